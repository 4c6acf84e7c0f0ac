WITH names AS (
    SELECT DISTINCT container_name
    FROM {{finite_samples}}
    WHERE metric IN ('container_cpu_usage_seconds_total', 'container_memory_rss') AND container_name != ''
),
cpu AS (SELECT container_name, sum(used) AS used FROM {{cpu_steps}} GROUP BY ALL),
rss AS (
    SELECT container_name, avg(rss_bytes) AS mean_rss_bytes, max(rss_bytes) AS peak_rss_bytes
    FROM {{memory_usage_range}}
    GROUP BY ALL
)
SELECT container_name, coalesce(used, 0) AS cpu_seconds, coalesce(used, 0) / nullif(sum(used) OVER (), 0) AS cpu_share,
       mean_rss_bytes, peak_rss_bytes
FROM names LEFT JOIN cpu USING (container_name) LEFT JOIN rss USING (container_name)
