-- Arm with the best mean reward in the first seven days of the log.
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM decision_log ORDER BY decision_id),
st AS (SELECT min(decided_at) AS t0 FROM decision_log),
w AS (SELECT action AS arm_id, count(*) AS n, avg(reward) AS m FROM d, st
      WHERE decided_at < t0 + INTERVAL 7 DAY AND reward IS NOT NULL GROUP BY action)
SELECT a.arm_id, coalesce(w.n, 0), coalesce(w.m, 0) AS m FROM arm_catalog a LEFT JOIN w USING (arm_id)
ORDER BY m DESC, a.arm_id LIMIT 1
