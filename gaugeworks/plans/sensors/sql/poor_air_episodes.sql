WITH points AS (
    SELECT home_id, room, ts, max(air) AS air
    FROM {{readings_by_room}}
    WHERE ts IS NOT NULL AND air IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, (lag(air) OVER w > 1000 AND ts <= lag(ts) OVER w + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM points
    WINDOW w AS (PARTITION BY home_id, room ORDER BY ts)
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY home_id, room ORDER BY ts) AS episode FROM marked)
SELECT home_id, room, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(air) AS peak_air,
       avg(air) AS mean_air
FROM numbered
WHERE air > 1000
GROUP BY home_id, room, episode
