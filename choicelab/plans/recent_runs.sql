-- The newest 20 runs with counts and shadow distance.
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
         FROM (SELECT run_id, k, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY run_id),
sh AS (SELECT * FROM ev WHERE event_type = 'entity_processed' AND shadow_action IS NOT NULL),
p AS (SELECT run_id, action AS a, count(*) AS n FROM sh GROUP BY ALL),
q AS (SELECT run_id, shadow_action AS a, count(*) AS n FROM sh GROUP BY ALL),
pq AS (SELECT coalesce(p.run_id, q.run_id) AS run_id, coalesce(p.n, 0) AS pn, coalesce(q.n, 0) AS qn
       FROM p FULL JOIN q ON p.run_id = q.run_id AND p.a = q.a),
tv AS (SELECT run_id, sum(abs(x)) / 2 AS shadow_tvd FROM (
         SELECT run_id, pn / sum(pn) OVER (PARTITION BY run_id) - qn / sum(qn) OVER (PARTITION BY run_id) AS x FROM pq)
       GROUP BY run_id),
top AS (SELECT s.*, coalesce(maps.m, MAP {}) AS action_counts,
               row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn
        FROM summary s LEFT JOIN maps USING (run_id))
SELECT top.run_id, started_at, status, processed, failed, action_counts, tv.shadow_tvd, tv.shadow_tvd > 0.15, rn = 1
FROM top LEFT JOIN tv USING (run_id) WHERE rn <= 20
