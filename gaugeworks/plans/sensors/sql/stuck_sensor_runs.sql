WITH marked AS (
    SELECT *, (value = lag(value) OVER (PARTITION BY home_id, measure_name ORDER BY ts, reading_id))
        IS NOT TRUE AS opens
    FROM {{readings_by_measure}}
    WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY home_id, measure_name ORDER BY ts, reading_id) AS run FROM marked
)
SELECT home_id, measure_name, min(reading_id) FILTER (opens) AS first_reading_id, min(ts) AS first_ts,
       max(ts) AS last_ts, count(*) AS readings, min(value) AS stuck_value
FROM numbered
GROUP BY home_id, measure_name, run
HAVING readings >= 12
