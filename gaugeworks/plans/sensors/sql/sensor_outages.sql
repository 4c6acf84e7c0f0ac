SELECT home_id, room, lag(ts) OVER (PARTITION BY home_id, room ORDER BY ts) AS last_heard, ts AS next_heard,
       epoch(ts - last_heard) AS gap_seconds
FROM {{readings_by_room}}
WHERE ts IS NOT NULL AND coalesce(temperature, humidity, air) IS NOT NULL
QUALIFY gap_seconds > 3600
