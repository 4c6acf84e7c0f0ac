SELECT grain, date_trunc(grain, ts) AS period_start, home_id, room, count(*) AS readings,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(humidity) AS avg_humidity, max(air) AS max_air
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {{readings_by_room}} WHERE ts IS NOT NULL)
GROUP BY grain, period_start, room, ROLLUP (home_id)
