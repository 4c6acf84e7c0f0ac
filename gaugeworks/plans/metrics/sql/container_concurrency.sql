WITH lives AS (
    SELECT container_name, host, cgroup, min(ts) AS first_ts, max(ts) AS last_ts
    FROM metric_samples
    WHERE container_name != ''
    GROUP BY ALL
),
starts AS (
    SELECT a.host, a.first_ts, count(*) AS alive
    FROM lives a JOIN lives b ON a.host = b.host AND a.first_ts BETWEEN b.first_ts AND b.last_ts
    GROUP BY a.container_name, a.host, a.cgroup, a.first_ts
)
SELECT host, count(*) AS containers, max(alive) AS peak_alive, first(first_ts ORDER BY alive DESC, first_ts) AS peak_ts
FROM starts
GROUP BY ALL
