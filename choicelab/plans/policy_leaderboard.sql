-- Latest logged evaluation per policy and k, one column per metric.
WITH ev AS (
  SELECT outcome_id, policy_id, created_at, reward,
         regexp_extract(substr(action, 6), '^([^@]+)', 1) AS metric,
         CASE WHEN contains(action, '@') THEN CAST(regexp_extract(action, '@(\d+)$', 1) AS INTEGER) END AS k
  FROM outcome_log WHERE user_id = 0 AND starts_with(action, 'eval_')
),
evals AS (SELECT policy_id, created_at, k, max(outcome_id) AS max_id
          FROM ev WHERE k IS NOT NULL GROUP BY ALL),
latest AS (SELECT policy_id, k, arg_max(created_at, (created_at, max_id)) AS evaluated_at
           FROM evals GROUP BY ALL)
SELECT l.policy_id, l.k, l.evaluated_at,
       max(CASE WHEN ev.metric = 'ndcg' THEN ev.reward END) AS ndcg,
       max(CASE WHEN ev.metric = 'mrr' THEN ev.reward END) AS mrr,
       max(CASE WHEN ev.metric = 'hit_rate' THEN ev.reward END) AS hit_rate
FROM latest l JOIN ev ON ev.policy_id = l.policy_id AND ev.created_at = l.evaluated_at
                     AND (ev.k IS NULL OR ev.k = l.k)
GROUP BY l.policy_id, l.k, l.evaluated_at
