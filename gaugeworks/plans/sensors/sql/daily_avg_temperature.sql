SELECT home_id, ts::DATE AS record_date, avg(COLUMNS('temperature_(.*)')::DOUBLE) AS "avg_temp_\1"
FROM {{finite_readings}}
GROUP BY ALL
ORDER BY record_date NULLS FIRST, home_id
