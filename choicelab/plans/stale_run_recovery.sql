-- Runs running more than 30 minutes before the latest event become failed.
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
cutoff AS (SELECT max(ts) AS a FROM run_events)
SELECT run_id,
       CASE WHEN status = 'running' AND started_at < a - INTERVAL 30 MINUTE THEN 'failed' ELSE status END,
       started_at,
       CASE WHEN status = 'running' AND started_at < a - INTERVAL 30 MINUTE THEN a ELSE completed_at END
FROM summary, cutoff
