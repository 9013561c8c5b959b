-- Every interaction with its user's and item's rating statistics.
WITH u AS (SELECT user_id, avg(rating) a, count(rating) c, coalesce(stddev_samp(rating), 0) s
           FROM interactions GROUP BY user_id),
     i AS (SELECT item_id, avg(rating) a, count(rating) c, coalesce(stddev_samp(rating), 0) s
           FROM interactions GROUP BY item_id)
SELECT x.user_id, x.item_id, x.rating, x.ts, u.a, u.c, u.s, i.a, i.c, i.s
FROM interactions x JOIN u USING (user_id) JOIN i USING (item_id)
