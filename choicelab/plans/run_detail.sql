-- Each run with its processed outcomes and failures in time order.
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
o AS (SELECT run_id, list({'ts': ts, 'entity_id': entity_id, 'action': action, 'rule': rule, 'permission': permission}
                      ORDER BY ts, event_id) AS outcomes
      FROM ev WHERE event_type = 'entity_processed' GROUP BY run_id),
f AS (SELECT run_id, list({'ts': ts, 'entity_id': entity_id, 'error_type': error_type, 'error_message': error_message}
                      ORDER BY ts, event_id) AS failures
      FROM ev WHERE event_type = 'entity_failed' GROUP BY run_id)
SELECT s.run_id, s.status, s.started_at, s.completed_at, coalesce(o.outcomes, []), coalesce(f.failures, [])
FROM summary s LEFT JOIN o USING (run_id) LEFT JOIN f USING (run_id)
