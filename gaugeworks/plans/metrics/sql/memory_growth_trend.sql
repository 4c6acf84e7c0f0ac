WITH points AS (
    SELECT *, epoch(ts - min(ts) OVER (PARTITION BY container_name, host, cgroup)) AS elapsed
    FROM {{finite_samples}}
    WHERE metric = 'container_memory_rss' AND container_name != ''
)
SELECT container_name, host, cgroup, count(*) AS samples,
       if(min(sample_value) = max(sample_value), 0, regr_slope(sample_value, elapsed)) AS bytes_per_second,
       if(min(sample_value) = max(sample_value), NULL, regr_r2(sample_value, elapsed)) AS r_squared
FROM points
GROUP BY ALL
HAVING count(DISTINCT ts) >= 12
