-- Categories, largest share and swaps of the base, diversity and share-cap lists.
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
req AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY base_rank) AS cr FROM base
                       WHERE category <> '(unmapped)') WHERE cr = 1 ORDER BY base_rank LIMIT 6),
fill AS (SELECT * FROM base WHERE item_id NOT IN (SELECT item_id FROM req) ORDER BY base_rank
         LIMIT 10 - (SELECT count(*) FROM req)),
dl AS (
  SELECT item_id, score, category, base_rank FROM head WHERE (SELECT count(DISTINCT category) FROM head) >= 6
  UNION ALL
  SELECT item_id, score, category, base_rank FROM (SELECT item_id, score, category, base_rank FROM req
                                                   UNION ALL SELECT item_id, score, category, base_rank FROM fill)
  WHERE (SELECT count(DISTINCT category) FROM head) < 6
),
el AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY base_rank) AS cr FROM base)
       WHERE cr <= 2 ORDER BY base_rank LIMIT 10),
sk AS (SELECT * FROM base WHERE item_id NOT IN (SELECT item_id FROM el) ORDER BY base_rank
       LIMIT greatest(0, 10 - (SELECT count(*) FROM el))),
cl AS (SELECT item_id, score, category, base_rank FROM el UNION ALL SELECT item_id, score, category, base_rank FROM sk)
SELECT 'none', CAST(count(*) AS INTEGER), round(max(c) / 10.0, 3), CAST(sum(sw) AS INTEGER)
FROM (SELECT category, count(*) AS c, count(*) FILTER (WHERE base_rank > 10) AS sw FROM head GROUP BY category)
UNION ALL
SELECT 'diversity', CAST(count(*) AS INTEGER), round(max(c) / 10.0, 3), CAST(sum(sw) AS INTEGER)
FROM (SELECT category, count(*) AS c, count(*) FILTER (WHERE base_rank > 10) AS sw FROM dl GROUP BY category)
UNION ALL
SELECT 'share_cap', CAST(count(*) AS INTEGER), round(max(c) / 10.0, 3), CAST(sum(sw) AS INTEGER)
FROM (SELECT category, count(*) AS c, count(*) FILTER (WHERE base_rank > 10) AS sw FROM cl GROUP BY category)
