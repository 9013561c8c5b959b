-- Every arm scored for every logged decision context by a dot product.
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM decision_log ORDER BY decision_id),
s AS (
  SELECT d.decision_id, a.arm_id, list_sum(list_transform(list_zip(d.context, a.features), lambda x: x[1] * x[2])) AS score
  FROM d CROSS JOIN arm_catalog a WHERE d.context IS NOT NULL
)
SELECT decision_id, arm_id, score FROM s
