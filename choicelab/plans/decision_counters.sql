-- Counter totals over every delivered event and every run.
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
)
SELECT 'action', action, count(*) FROM run_events WHERE event_type = 'entity_processed' GROUP BY action
UNION ALL SELECT 'permission', permission, count(*) FROM run_events WHERE event_type = 'entity_processed' GROUP BY permission
UNION ALL SELECT 'error_type', error_type, count(*) FROM run_events WHERE event_type = 'entity_failed' GROUP BY error_type
UNION ALL SELECT 'run_status', status, count(*) FROM summary GROUP BY status
