-- Action share change between runs started before 2026-03-01 and the rest.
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
starts AS (SELECT run_id, min(ts) AS st FROM ev WHERE event_type = 'run_started' GROUP BY run_id),
proc AS (SELECT e.action, coalesce(s.st < TIMESTAMPTZ '2026-03-01 00:00:00+00', false) AS is_base
         FROM ev e LEFT JOIN starts s USING (run_id) WHERE e.event_type = 'entity_processed' AND NOT e.dry_run),
c AS (SELECT action, count(*) FILTER (WHERE is_base) AS b, count(*) FILTER (WHERE NOT is_base) AS cn
      FROM proc GROUP BY action),
t AS (SELECT sum(b) AS bt, sum(cn) AS ct FROM c)
SELECT action, b, cn, b / CASE WHEN bt = 0 THEN 1 ELSE bt END, cn / CASE WHEN ct = 0 THEN 1 ELSE ct END,
       cn / CASE WHEN ct = 0 THEN 1 ELSE ct END - b / CASE WHEN bt = 0 THEN 1 ELSE bt END
FROM c, t
