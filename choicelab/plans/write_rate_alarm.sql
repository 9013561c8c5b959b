-- Outcome writes of live runs counted over the trailing minute.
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
w AS (SELECT e.event_id, e.ts FROM ev e JOIN summary s USING (run_id)
      WHERE e.event_type = 'entity_processed' AND NOT s.dry_run)
SELECT a.event_id, a.ts, count(*) AS recent, count(*) > 500
FROM w a JOIN w b ON b.ts > a.ts - INTERVAL 60 SECOND AND b.ts <= a.ts
GROUP BY a.event_id, a.ts
