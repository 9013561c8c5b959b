-- Per-user rating mean, count and sample deviation (0 below two ratings).
SELECT user_id, avg(rating) AS user_avg_rating, count(rating) AS user_rating_count,
       coalesce(stddev_samp(rating), 0) AS user_rating_std
FROM interactions GROUP BY user_id
