-- Final arm state of the streaming bandit: warm start plus served epsilon-greedy rewards within [0, 1].
WITH warm AS (
  SELECT item_id, (coalesce(sum(rating), 0) - count(*)) / 4.0 AS rs, count(*) AS n FROM interactions GROUP BY item_id
),
fb AS (
  SELECT CAST(action AS BIGINT) AS item_id, sum(reward) AS rs, count(*) AS n
  FROM outcome_log
  WHERE policy_id = 'epsilon_greedy' AND regexp_full_match(action, '[0-9]+') AND reward IS NOT NULL
    AND reward >= 0 AND reward <= 1
  GROUP BY ALL
)
SELECT coalesce(w.item_id, f.item_id), coalesce(w.rs, 0) + coalesce(f.rs, 0), coalesce(w.n, 0) + coalesce(f.n, 0),
       (coalesce(w.rs, 0) + coalesce(f.rs, 0)) / (coalesce(w.n, 0) + coalesce(f.n, 0))
FROM warm w FULL JOIN fb f ON w.item_id = f.item_id
