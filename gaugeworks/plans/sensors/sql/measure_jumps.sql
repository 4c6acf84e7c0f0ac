SELECT reading_id, measure_name, home_id, ts,
       lag(value, 4) OVER (PARTITION BY home_id, measure_name ORDER BY ts, reading_id) AS earlier_value,
       value AS current_value,
       1 - value::DOUBLE / nullif(earlier_value, 0)::DOUBLE AS relative_change
FROM {{readings_by_measure}}
WHERE ts IS NOT NULL
QUALIFY abs(relative_change) > 0.1
