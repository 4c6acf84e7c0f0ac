SELECT selector_no, container_name, metric, host, cgroup, cpu, count(DISTINCT ts) AS samples, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM metric_samples
JOIN (
    VALUES (1, 'container_cpu_usage_seconds_total', '.+'), (2, 'container_memory_rss', '.+'),
           (3, 'container_memory_rss', '(node.*)?')
) selectors (selector_no, metric, name_pattern) USING (metric)
WHERE regexp_full_match(coalesce(container_name, ''), name_pattern, 's')
GROUP BY ALL
