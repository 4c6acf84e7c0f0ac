WITH typed AS (
    SELECT home_id, {{time_of_text}} AS ts,
           try_cast(regexp_extract(COLUMNS('^(temperature|humidity|air)_.*'), '^-?\d+(\.\d+)?$') AS FLOAT) AS "\0"
    FROM {{accepted_records}}
),
moves AS (
    SELECT *, abs(1 - COLUMNS('humidity_(.*)')::DOUBLE / nullif(lag(COLUMNS('humidity_(.*)'), 4) OVER (
        PARTITION BY home_id, ts IS NULL
        ORDER BY ts, humidity_salon NULLS FIRST, humidity_chambre NULLS FIRST, humidity_bureau NULLS FIRST,
                 humidity_exterieur NULLS FIRST
    ), 0)::DOUBLE) AS "move_\1"
    FROM typed
)
SELECT home_id, ts::DATE AS record_date, count(*) AS readings, avg(COLUMNS('temperature_(.*)')) AS "avg_temp_\1",
       max(greatest(air_salon, air_chambre, air_bureau, air_exterieur))
           FILTER (list_count([air_salon, air_chambre, air_bureau, air_exterieur]) = 4) AS max_air_quality,
       count(ts) FILTER (greatest(move_salon, move_chambre, move_bureau, move_exterieur) > 0.1) AS humidity_jumps
FROM moves
GROUP BY ALL
