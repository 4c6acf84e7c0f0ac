SELECT container_name, eval_ts, 100 * sum(rate_per_second) AS cpu_percent
FROM {{series_at_times}}
WHERE metric = 'container_cpu_usage_seconds_total' AND container_name != '' AND n >= 2
GROUP BY ALL
