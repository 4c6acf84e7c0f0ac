-- The readings with NaN and infinities as null.
SELECT reading_id, home_id, ts, landed_at,
       if(isfinite(COLUMNS('^(temperature|humidity|air)_.*')), COLUMNS('^(temperature|humidity|air)_.*'), NULL) AS "\0"
FROM sensor_readings
