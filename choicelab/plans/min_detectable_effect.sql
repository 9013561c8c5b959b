-- Minimum detectable effect per experiment, metric and segment ('*' for all rows) from the control arm.
WITH c AS (
  SELECT DISTINCT ON (obs_id) * FROM experiment_obs ORDER BY obs_id
),
ctl AS (SELECT * FROM c WHERE lower(trim(arm)) = 'control' AND value IS NOT NULL),
g AS (
  SELECT experiment_id, metric, '*' AS segment, value FROM ctl
  UNION ALL SELECT experiment_id, metric, segment, value FROM ctl WHERE segment IS NOT NULL
)
SELECT experiment_id, metric, segment, count(*) AS n, stddev_pop(value) AS s,
       (1.959964 + 0.841621) * stddev_pop(value) * sqrt(2.0 / count(*))
FROM g GROUP BY ALL
