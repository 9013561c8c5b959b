-- Reward times the served title price per served outcome.
SELECT o.outcome_id, o.policy_id, o.reward * t.price
FROM outcome_log o LEFT JOIN titles t ON t.item_id = TRY_CAST(o.action AS BIGINT) AND o.action NOT LIKE '%.%'
WHERE NOT starts_with(o.action, 'eval_')
