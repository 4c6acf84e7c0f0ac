SELECT container_name, host, cgroup, ts AS reset_ts, count(*) AS series_dropped,
       epoch(ts - lag(ts) OVER (PARTITION BY container_name, host, cgroup ORDER BY ts)) AS seconds_since_previous
FROM {{cpu_steps}}
WHERE dropped
GROUP BY container_name, host, cgroup, ts
