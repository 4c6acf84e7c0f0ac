-- One row per reading and measure: the raw value, and the value if it is finite.
SELECT *, if(isfinite(raw), raw, NULL) AS value
FROM sensor_readings
UNPIVOT INCLUDE NULLS (raw FOR measure_name IN (COLUMNS('^(temperature|humidity|air)_.*')))
