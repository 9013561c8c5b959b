-- IPS and clipped IPS value of the softmax (temperature 0.5) target policy per logging policy.
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM decision_log ORDER BY decision_id),
v AS (
  SELECT d.*,
    CASE WHEN context IS NULL THEN 'q' WHEN reward IS NULL THEN 'q' WHEN propensity IS NULL THEN 'q'
         WHEN propensity <= 0 OR propensity > 1 THEN 'q'
         WHEN action NOT IN (SELECT arm_id FROM arm_catalog) THEN 'q' END AS bad
  FROM d
),
s AS (
  SELECT v.decision_id, a.arm_id, list_sum(list_transform(list_zip(v.context, a.features), lambda x: x[1] * x[2])) AS score
  FROM v CROSS JOIN arm_catalog a WHERE v.bad IS NULL
),
p AS (SELECT decision_id, arm_id, exp((score - max(score) OVER (PARTITION BY decision_id)) / 0.5) AS e FROM s),
tp AS (SELECT decision_id, arm_id, e / sum(e) OVER (PARTITION BY decision_id) AS prob FROM p),
w AS (SELECT v.*, tp.prob / v.propensity AS weight FROM v JOIN tp ON tp.decision_id = v.decision_id AND tp.arm_id = v.action),
g AS (SELECT logging_policy FROM v UNION SELECT 'all'),
st AS (
  SELECT coalesce(logging_policy, 'all') AS lp, count(*) AS n, avg(reward) AS mr, avg(weight * reward) AS ips,
         avg(least(weight, 10) * reward) AS cips, max(weight) AS mw
  FROM w GROUP BY ROLLUP (logging_policy)
),
qu AS (SELECT coalesce(logging_policy, 'all') AS lp, count(*) AS nq FROM v WHERE bad IS NOT NULL GROUP BY ROLLUP (logging_policy))
SELECT g.logging_policy, coalesce(st.n, 0), coalesce(qu.nq, 0), coalesce(st.mr, 0), coalesce(st.ips, 0),
       coalesce(st.cips, 0), coalesce(st.mw, 0)
FROM g LEFT JOIN st ON st.lp = g.logging_policy LEFT JOIN qu ON qu.lp = g.logging_policy
WHERE st.lp IS NOT NULL OR qu.lp IS NOT NULL
