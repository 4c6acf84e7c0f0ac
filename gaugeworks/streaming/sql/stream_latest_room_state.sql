SELECT home_id, measure_name, reading_id, ts, value AS latest_value
FROM {{readings_by_measure}}
WHERE ts IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY home_id, measure_name ORDER BY ts DESC, landed_at DESC, reading_id DESC) = 1
