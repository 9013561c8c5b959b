-- Softmax (temperature 1) probability of each arm for every logged decision.
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM decision_log ORDER BY decision_id),
s AS (
  SELECT d.decision_id, a.arm_id, list_sum(list_transform(list_zip(d.context, a.features), lambda x: x[1] * x[2])) AS score
  FROM d CROSS JOIN arm_catalog a WHERE d.context IS NOT NULL
),
p AS (SELECT decision_id, arm_id, score,
             exp((score - max(score) OVER (PARTITION BY decision_id)) / 1.0) AS e FROM s)
SELECT decision_id, arm_id, e / sum(e) OVER (PARTITION BY decision_id) FROM p
