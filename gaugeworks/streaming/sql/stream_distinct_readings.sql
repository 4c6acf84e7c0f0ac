SELECT home_id, ts, reading_id, landed_at, COLUMNS('^(temperature|humidity|air)_')
FROM {{finite_readings}}
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY landed_at, reading_id) = 1
