SELECT container_name, host, cgroup, ts,
       sum(sample_value) FILTER (metric = 'container_cpu_usage_seconds_total') AS cpu_seconds_total,
       sum(sample_value) FILTER (metric = 'container_memory_rss') AS rss_bytes
FROM {{finite_samples}}
WHERE container_name != '' AND metric IN ('container_cpu_usage_seconds_total', 'container_memory_rss')
GROUP BY ALL
