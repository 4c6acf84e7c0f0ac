SELECT home_id, count(*) AS messages FROM sensor_readings GROUP BY ALL
