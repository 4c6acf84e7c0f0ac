SELECT container_name, metric, host, cgroup, cpu, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start,
       count(*) AS samples, min(sample_value) AS min_value, max(sample_value) AS max_value,
       avg(sample_value) AS mean_value, arg_max(sample_value, ts) AS latest_value
FROM {{finite_samples}}
GROUP BY ALL
