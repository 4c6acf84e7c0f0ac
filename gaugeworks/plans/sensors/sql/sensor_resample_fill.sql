WITH points AS (
    SELECT home_id, measure_name, ts, avg(value) AS value
    FROM {{readings_by_measure}}
    WHERE ts IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(value) OVER w AS next_value
    FROM points
    WINDOW w AS (PARTITION BY home_id, measure_name ORDER BY ts)
),
covered AS (
    SELECT *, unnest(generate_series(
        time_bucket(INTERVAL 15 MINUTE, ts), if(next_ts <= ts + INTERVAL 6 HOUR, next_ts, ts), INTERVAL 15 MINUTE
    )) AS grid_ts
    FROM pairs
),
filled AS (
    SELECT home_id, grid_ts, measure_name,
           if(grid_ts = ts, value, value + (next_value - value) * epoch(grid_ts - ts) / epoch(next_ts - ts)) AS value
    FROM covered
    WHERE grid_ts = ts OR grid_ts > ts AND grid_ts < next_ts
)
SELECT * FROM filled
PIVOT (first(value) FOR measure_name IN (
    'temperature_salon', 'humidity_salon', 'air_salon',
    'temperature_chambre', 'humidity_chambre', 'air_chambre',
    'temperature_bureau', 'humidity_bureau', 'air_bureau',
    'temperature_exterieur', 'humidity_exterieur', 'air_exterieur'
))
