WITH known AS (SELECT * FROM {{readings_by_room}} WHERE ts IS NOT NULL AND humidity IS NOT NULL),
baselines AS (SELECT home_id, room, ts, arg_max(humidity, reading_id) AS humidity FROM known GROUP BY ALL)
SELECT k.reading_id, k.room, k.home_id, k.ts, b.ts AS baseline_ts,
       1 - k.humidity::DOUBLE / nullif(b.humidity, 0)::DOUBLE AS relative_change
FROM known k ASOF JOIN baselines b ON k.home_id = b.home_id AND k.room = b.room AND k.ts - INTERVAL 1 HOUR >= b.ts
WHERE b.ts >= k.ts - INTERVAL 2 HOUR AND abs(relative_change) > 0.1
