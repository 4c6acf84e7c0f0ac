WITH times AS (SELECT max(ts) AS eval_ts FROM metric_samples)
SELECT * FROM {{cpu_at_times}}
