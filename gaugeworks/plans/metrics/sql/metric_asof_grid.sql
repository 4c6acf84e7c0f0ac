WITH times AS {{whole_minutes}}
SELECT container_name, metric, host, cgroup, cpu, eval_ts, sample_ts, latest AS sample_value FROM {{series_at_times}}
