-- Final windows of the streaming event rates: events per second by type over sliding five-minute windows.
WITH starts AS (
  SELECT e.event_type, time_bucket(INTERVAL 1 MINUTE, e.ts) - (INTERVAL 1 MINUTE) * k AS ws
  FROM run_events e, range(0, 5) r(k)
)
SELECT ws, ws + INTERVAL 5 MINUTE, event_type, count(*), count(*) / 300.0
FROM starts GROUP BY ALL
