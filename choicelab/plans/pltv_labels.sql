-- Sum of the user's ratings in (ts, ts + 30], for rows whose horizon ends by the latest ts.
WITH cutoff AS (SELECT max(ts) AS c FROM interactions)
SELECT x.user_id, x.item_id, x.rating, x.ts,
       coalesce((SELECT sum(y.rating) FROM interactions y
                 WHERE y.user_id = x.user_id AND y.ts > x.ts AND y.ts <= x.ts + 30), 0) AS pltv
FROM interactions x, cutoff
WHERE x.ts + 30 <= cutoff.c
