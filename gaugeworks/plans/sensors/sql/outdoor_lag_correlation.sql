WITH hours AS (
    SELECT home_id, room, date_trunc('hour', ts) AS hour_start, avg(temperature) AS mean
    FROM {{readings_by_room}}
    WHERE ts IS NOT NULL AND temperature BETWEEN -30 AND 60
    GROUP BY ALL
)
SELECT i.home_id, i.room, lag_hours::INT AS lag_hours, count(*) AS pairs,
       if(min(i.mean) < max(i.mean) AND min(o.mean) < max(o.mean), corr(i.mean, o.mean), NULL) AS correlation
FROM (SELECT *, unnest(range(7)) AS lag_hours FROM hours WHERE room != 'exterieur') i
JOIN hours o ON o.home_id = i.home_id AND o.room = 'exterieur' AND o.hour_start = i.hour_start - to_hours(lag_hours)
GROUP BY ALL
HAVING pairs >= 12
