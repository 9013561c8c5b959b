-- Per user, summed served reward and whether it reaches 0.5.
SELECT user_id, coalesce(sum(reward), 0) AS t, CAST(coalesce(sum(reward), 0) >= 0.5 AS INTEGER)
FROM outcome_log WHERE NOT starts_with(action, 'eval_') GROUP BY user_id
