-- Arm state per item warm-started from ratings: rewards (rating - 1) / 4.
SELECT item_id, (coalesce(sum(rating), 0) - count(*)) / 4.0 AS reward_sum, count(*) AS pulls,
       (coalesce(sum(rating), 0) - count(*)) / 4.0 / count(*) AS estimate
FROM interactions GROUP BY item_id
