WITH indoor AS (SELECT * FROM {{readings_by_room}} WHERE ts IS NOT NULL AND room != 'exterieur'),
rises AS (
    SELECT reading_id, room, home_id, ts,
           lag(humidity, 4) OVER (PARTITION BY home_id, room ORDER BY ts, reading_id) AS baseline
    FROM indoor
    QUALIFY baseline > 0 AND 1 - humidity::DOUBLE / baseline::DOUBLE < -0.1
)
SELECT r.*, min(later.ts) AS recovered_ts, epoch(min(later.ts - r.ts)) AS recovery_seconds
FROM rises r
LEFT JOIN indoor later
       ON later.home_id = r.home_id AND later.room = r.room AND later.humidity <= r.baseline
      AND later.ts > r.ts AND later.ts <= r.ts + INTERVAL 24 HOUR
GROUP BY ALL
