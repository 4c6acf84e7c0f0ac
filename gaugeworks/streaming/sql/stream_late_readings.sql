SELECT reading_id, home_id, ts,
       max(ts) OVER (
           PARTITION BY home_id ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_ts,
       epoch(newest_ts - ts) AS behind_seconds
FROM sensor_readings
WHERE ts IS NOT NULL
QUALIFY behind_seconds > 3600
