-- Each CPU sample of a named container with the seconds it adds, null for a series' first.
SELECT *, sample_value < lag(sample_value) OVER w AS dropped,
       if(dropped, sample_value, sample_value - lag(sample_value) OVER w) AS used
FROM {{finite_samples}}
WHERE metric = 'container_cpu_usage_seconds_total' AND container_name != ''
WINDOW w AS (PARTITION BY container_name, host, cgroup, cpu ORDER BY ts)
