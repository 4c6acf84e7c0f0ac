SELECT home_id, ts::DATE AS record_date, count(*) AS readings, avg(COLUMNS('temperature_(.*)')) AS "avg_temp_\1"
FROM {{typed_messages}}
WHERE home_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
