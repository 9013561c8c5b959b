-- Running reward and regret per logging policy against the best arm mean reward.
WITH d AS (SELECT DISTINCT ON (decision_id) * FROM decision_log WHERE reward IS NOT NULL ORDER BY decision_id),
best AS (SELECT max(m) AS b FROM (SELECT avg(reward) AS m FROM d GROUP BY action)),
c AS (SELECT logging_policy, decision_id,
             row_number() OVER (PARTITION BY logging_policy ORDER BY decided_at, decision_id) AS step,
             sum(reward) OVER (PARTITION BY logging_policy ORDER BY decided_at, decision_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr
      FROM d)
SELECT logging_policy, step, decision_id, cr, step * b - cr FROM c, best
