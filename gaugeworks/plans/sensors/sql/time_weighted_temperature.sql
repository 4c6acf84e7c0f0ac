WITH points AS (
    SELECT home_id, room, ts, arg_max(temperature, reading_id)::DOUBLE AS temperature
    FROM {{readings_by_room}}
    WHERE ts IS NOT NULL AND temperature IS NOT NULL
    GROUP BY ALL
),
holds AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY home_id, room ORDER BY ts), ts + INTERVAL 1 HOUR) AS until,
           unnest([ts::DATE, ts::DATE + 1]) AS record_date
    FROM points
),
pieces AS (
    SELECT *, epoch(least(until, record_date + INTERVAL 1 DAY) - greatest(ts, record_date::TIMESTAMP)) AS held
    FROM holds
)
SELECT home_id, room, record_date, sum(held) AS covered_seconds, sum(temperature * held) / sum(held) AS avg_temp
FROM pieces
WHERE held > 0
GROUP BY ALL
