-- Every title scored by its train interaction count (newest 5 rows per user held out) and ranked.
WITH ordered AS (
  SELECT item_id, row_number() OVER (PARTITION BY user_id
                                     ORDER BY ts DESC, item_id ASC, rating DESC NULLS LAST) AS recency
  FROM interactions
),
counts AS (SELECT item_id, count(*) AS n FROM ordered WHERE recency > 5 GROUP BY item_id),
scored AS (SELECT t.item_id, coalesce(c.n, 0) AS score FROM titles t LEFT JOIN counts c USING (item_id))
SELECT item_id, score, CAST(row_number() OVER (ORDER BY score DESC, item_id ASC) AS INTEGER) AS rank
FROM scored
