SELECT reading_id, home_id, ts,
       avg(COLUMNS('^(temperature|humidity|air)_.*')) OVER (
           PARTITION BY home_id ORDER BY ts RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
       ) AS "\0"
FROM {{finite_readings}}
WHERE ts IS NOT NULL
