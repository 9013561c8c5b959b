-- 1 when a served outcome reward reaches 0.5.
SELECT outcome_id, policy_id, CASE WHEN reward IS NULL THEN NULL WHEN reward >= 0.5 THEN 1 ELSE 0 END
FROM outcome_log WHERE NOT starts_with(action, 'eval_')
