-- Holdout NDCG@10, MRR and HitRate@10 of the popularity policy (newest 5 rows per user are test).
WITH ordered AS (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY ts DESC, item_id ASC, rating DESC NULLS LAST) AS recency
  FROM interactions
),
train AS (SELECT * FROM ordered WHERE recency > 5),
test AS (SELECT DISTINCT user_id, item_id FROM ordered WHERE recency <= 5),
catalogue AS (
  SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id ASC) AS rnk
  FROM train GROUP BY item_id
),
per_user AS (
  SELECT t.user_id,
         count(*) AS n_rel,
         sum(CASE WHEN c.rnk <= 10 THEN 1.0 / log2(c.rnk + 1) ELSE 0 END) AS dcg,
         min(c.rnk) AS best
  FROM test t LEFT JOIN catalogue c ON t.item_id = c.item_id
  GROUP BY t.user_id
),
scored AS (
  SELECT user_id,
         dcg / (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(n_rel, 10) + 1) r(i)) AS ndcg,
         coalesce(1.0 / best, 0) AS mrr,
         CASE WHEN best <= 10 THEN 1.0 ELSE 0.0 END AS hit_rate
  FROM per_user
)
SELECT 'popularity' AS policy_id, 10 AS k, count(*) AS users,
       avg(ndcg) AS ndcg, avg(mrr) AS mrr, avg(hit_rate) AS hit_rate
FROM scored
