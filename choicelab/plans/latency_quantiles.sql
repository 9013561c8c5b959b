-- Exact latency percentiles over five-minute windows starting every minute.
WITH v AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, e.ts) - (INTERVAL 1 MINUTE) * k AS ws, duration_ms
  FROM run_events e, range(0, 5) r(k)
  WHERE event_type IN ('entity_processed', 'entity_failed') AND duration_ms IS NOT NULL
)
SELECT ws, ws + INTERVAL 5 MINUTE, count(*), quantile_cont(duration_ms, 0.5), quantile_cont(duration_ms, 0.95),
       quantile_cont(duration_ms, 0.99)
FROM v GROUP BY ws
