SELECT home_id, ts::DATE AS record_date, count(*) AS readings, avg(COLUMNS('temperature_(.*)')) AS "avg_temp_\1",
       CASE WHEN max(landed_at) < '2025-03-26 12:00:00' THEN 'kept'
            WHEN min(landed_at) >= '2025-03-26 12:00:00' THEN 'added'
            ELSE 'revised' END AS refresh_action
FROM {{finite_readings}}
WHERE ts IS NOT NULL
GROUP BY ALL
