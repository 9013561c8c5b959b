-- Per-item rating mean, popularity count and sample deviation (0 below two ratings).
SELECT item_id, avg(rating) AS item_avg_rating, count(rating) AS item_popularity,
       coalesce(stddev_samp(rating), 0) AS item_rating_std
FROM interactions GROUP BY item_id
