WITH times AS {{whole_minutes}}
SELECT container_name, metric, host, cgroup, cpu, eval_ts, rate_per_second
FROM {{series_at_times}}
WHERE ends_with(metric, '_total') AND n >= 2
