WITH times AS (
    SELECT unnest(generate_series(date_trunc('minute', min(ts)), max(ts) + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE))
        AS eval_ts
    FROM metric_samples
)
SELECT * FROM {{cpu_at_times}}
