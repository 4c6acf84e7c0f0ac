WITH marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY container_name, host, cgroup ORDER BY ts) + INTERVAL 300 SECOND)
        IS NOT TRUE AS opens
    FROM (SELECT DISTINCT container_name, host, cgroup, ts FROM metric_samples WHERE container_name != '')
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY container_name, host, cgroup ORDER BY ts) AS number FROM marked
)
SELECT container_name, host, cgroup, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS scrapes
FROM numbered
GROUP BY container_name, host, cgroup, number
