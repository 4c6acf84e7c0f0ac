WITH readings AS (
    SELECT partition_id, msg_offset, home_id, ts,
           if(isfinite(COLUMNS('^(temperature|humidity|air)_.*')), COLUMNS('^(temperature|humidity|air)_.*'), NULL)
               AS "\0"
    FROM {{typed_messages}}
    WHERE home_id IS NOT NULL AND ts IS NOT NULL
),
reported AS (
    SELECT partition_id, msg_offset, home_id, ts,
           avg(COLUMNS('temperature_(.*)')) OVER (PARTITION BY home_id, ts::DATE) AS "avg_temp_\1",
           if(list_count([*COLUMNS('air_.*')]) = 4, greatest(*COLUMNS('air_.*')), NULL) AS max_air_quality,
           1 - COLUMNS('humidity_(.*)')::DOUBLE / nullif(
               lag(COLUMNS('humidity_(.*)'), 4, COLUMNS('humidity_(.*)'))
                   OVER (PARTITION BY home_id ORDER BY ts, partition_id, msg_offset),
               0)::DOUBLE AS "change_\1"
    FROM readings
)
SELECT partition_id, msg_offset, home_id, ts, COLUMNS('avg_temp_.*'), max_air_quality,
       if(largest > 0.1, COLUMNS('change_.*'), NULL) AS "\0"
FROM (
    SELECT *, greatest(abs(change_salon), abs(change_chambre), abs(change_bureau), abs(change_exterieur)) AS largest
    FROM reported
)
