-- Train-statistics features for every distinct test (user, item) pair.
WITH ordered AS (
  SELECT user_id, item_id, rating, ts,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id ASC, rating DESC NULLS LAST) AS recency
  FROM interactions
),
train AS (SELECT * FROM ordered WHERE recency > 5),
pairs AS (SELECT DISTINCT user_id, item_id FROM ordered WHERE recency <= 5),
u AS (SELECT user_id, avg(rating) a, count(rating) c, coalesce(stddev_samp(rating), 0) s FROM train GROUP BY user_id),
i AS (SELECT item_id, avg(rating) a, count(rating) c, coalesce(stddev_samp(rating), 0) s FROM train GROUP BY item_id)
SELECT p.user_id, p.item_id, CASE WHEN u.user_id IS NULL THEN 0 ELSE u.a END, coalesce(u.c, 0), coalesce(u.s, 0), i.a, i.c, i.s, i.item_id IS NOT NULL
FROM pairs p LEFT JOIN u USING (user_id) LEFT JOIN i USING (item_id)
