WITH corrected AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY landed_at DESC, reading_id DESC) = 1
),
filled AS (WITH sensor_readings AS (SELECT * FROM corrected) SELECT * FROM {{sensor_resample_fill}})
SELECT home_id, grid_ts AS ts, row_number() OVER (PARTITION BY home_id ORDER BY grid_ts) AS record_no,
       avg(COLUMNS('^(temperature|humidity|air)_.*')) OVER (
           PARTITION BY home_id ORDER BY grid_ts
           RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
       ) AS "\0"
FROM filled
