-- Per-run status, counts and action distribution, redelivered copies counted once.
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
keyed AS (
  SELECT e.run_id,
         CASE WHEN s.dry_run THEN e.action
              WHEN e.permission = 'blocked' THEN e.action || ':blocked'
              WHEN e.permission = 'approval_required' THEN e.action || ':approval_required'
              ELSE e.action END AS k
  FROM ev e JOIN summary s USING (run_id)
  WHERE e.event_type = 'entity_processed' AND e.action IS NOT NULL
),
maps AS (SELECT run_id, map_from_entries(list((k, n))) AS m
         FROM (SELECT run_id, k, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY run_id)
SELECT s.run_id, s.dry_run, s.status, s.started_at, s.completed_at, s.processed, s.failed,
       coalesce(maps.m, MAP {}) FROM summary s LEFT JOIN maps USING (run_id)
