WITH minutes AS (
    SELECT container_name, host, cgroup, date_trunc('minute', ts) AS minute, sum(used) AS used
    FROM {{cpu_steps}}
    WHERE used IS NOT NULL
    GROUP BY ALL
),
busy AS (
    SELECT * FROM minutes QUALIFY used - avg(used) OVER (PARTITION BY container_name, host, cgroup) > 0.000001
),
runs AS (
    SELECT container_name, host, cgroup, min(minute) AS start_ts, max(minute) + INTERVAL 1 MINUTE AS end_ts,
           sum(used) AS cpu_seconds
    FROM (SELECT *, row_number() OVER (PARTITION BY container_name, host, cgroup ORDER BY minute) AS n FROM busy)
    GROUP BY container_name, host, cgroup, minute - to_minutes(n)
)
SELECT *, (
    SELECT max(sample_value) FROM {{finite_samples}} s
    WHERE metric = 'container_memory_rss' AND ts >= start_ts AND ts < end_ts
      AND s.container_name = runs.container_name AND s.host = runs.host AND s.cgroup = runs.cgroup
) AS peak_rss_bytes
FROM runs
