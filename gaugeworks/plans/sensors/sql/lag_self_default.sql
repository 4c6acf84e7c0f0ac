SELECT reading_id, ts,
       lag(COLUMNS('humidity_.*'), 4, COLUMNS('humidity_.*')) OVER (ORDER BY ts, reading_id) AS "previous_\0"
FROM {{finite_readings}}
WHERE ts IS NOT NULL
