-- Popularity top 10 with at most 2 titles per genre.
WITH ordered AS (
  SELECT item_id, row_number() OVER (PARTITION BY user_id
                                     ORDER BY ts DESC, item_id ASC, rating DESC NULLS LAST) AS recency
  FROM interactions
),
counts AS (SELECT item_id, count(*) AS n FROM ordered WHERE recency > 5 GROUP BY item_id),
base AS (
  SELECT t.item_id, coalesce(c.n, 0) AS score,
         row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, t.item_id) AS base_rank,
         CASE WHEN t.genres = '(no genres listed)' THEN '(unmapped)' ELSE split_part(t.genres, '|', 1) END AS category
  FROM titles t LEFT JOIN counts c USING (item_id)
),
head AS (SELECT * FROM base WHERE base_rank <= 10),
el AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY base_rank) AS cr FROM base)
       WHERE cr <= 2 ORDER BY base_rank LIMIT 10),
sk AS (SELECT * FROM base WHERE item_id NOT IN (SELECT item_id FROM el) ORDER BY base_rank
       LIMIT greatest(0, 10 - (SELECT count(*) FROM el))),
cl AS (SELECT item_id, score, category, base_rank FROM el UNION ALL SELECT item_id, score, category, base_rank FROM sk)
SELECT CAST(row_number() OVER (ORDER BY base_rank) AS INTEGER), item_id, score, category,
       CAST(base_rank AS INTEGER), base_rank > 10 FROM cl
