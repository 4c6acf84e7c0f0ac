SELECT reading_id, home_id, ts,
       1 - COLUMNS('humidity_(.*)')::DOUBLE / nullif(
           lag(COLUMNS('humidity_(.*)'), 4, COLUMNS('humidity_(.*)'))
               OVER (PARTITION BY home_id ORDER BY ts, reading_id),
           0)::DOUBLE AS "change_\1"
FROM {{finite_readings}}
WHERE ts IS NOT NULL
