-- Upward-only z test of the recent failure rate against the baseline runs.
WITH ev AS (
  SELECT min(event_id) AS event_id, run_id, event_type, ts, entity_id, action, rule, permission, shadow_action,
         error_type, error_message, payload, expected_count, dry_run, duration_ms
  FROM run_events
  GROUP BY ALL
),
summary AS (
  SELECT run_id,
         bool_or(CASE WHEN event_type = 'run_started' THEN dry_run END) AS dry_run,
         CASE WHEN count(*) FILTER (WHERE event_type = 'run_completed') > 0 THEN 'completed' ELSE 'running' END AS status,
         min(ts) FILTER (WHERE event_type = 'run_started') AS started_at,
         max(ts) FILTER (WHERE event_type = 'run_completed') AS completed_at,
         count(*) FILTER (WHERE event_type = 'entity_processed') AS processed,
         count(*) FILTER (WHERE event_type = 'entity_failed') AS failed
  FROM ev GROUP BY run_id
  HAVING count(*) FILTER (WHERE event_type = 'run_started') > 0
),
newest AS (
  SELECT *, row_number() OVER (ORDER BY completed_at DESC, run_id ASC) AS pos
  FROM summary WHERE NOT dry_run AND status = 'completed'
  ORDER BY completed_at DESC, run_id ASC LIMIT 25
),
g AS (SELECT *, CASE WHEN pos <= 5 THEN 'recent' ELSE 'baseline' END AS grp FROM newest),
rates AS (SELECT grp, failed / greatest(processed, 1) AS v FROM g),
sp AS (SELECT 'failure_rate' AS metric,
              avg(v) FILTER (WHERE grp = 'recent') AS observed, avg(v) FILTER (WHERE grp = 'baseline') AS mu,
              CASE WHEN count(*) FILTER (WHERE grp = 'baseline') > 0
                   THEN coalesce(stddev_samp(v) FILTER (WHERE grp = 'baseline'), 0) END AS sigma,
              count(*) FILTER (WHERE grp = 'recent') AS nr, count(*) FILTER (WHERE grp = 'baseline') AS nb,
              avg(v) FILTER (WHERE grp = 'recent') - avg(v) FILTER (WHERE grp = 'baseline') AS gap
       FROM rates)
SELECT metric, round(observed, 4), round(mu - 3 * sigma, 4), round(mu + 3 * sigma, 4),
       CASE WHEN nr > 0 AND nb > 0 AND sigma >= 1e-10 THEN round(gap / sigma, 2) END,
       CASE WHEN nr = 0 OR nb = 0 THEN 'ok'
            WHEN sigma < 1e-10 THEN CASE WHEN gap > 0.05 THEN 'high' ELSE 'ok' END
            WHEN gap / sigma > 4 THEN 'high' WHEN gap / sigma > 3 THEN 'medium' ELSE 'ok' END
FROM sp
