-- Every whole minute from the first to the last sample.
SELECT eval_ts
FROM (
    SELECT min(ts) AS first_ts,
           unnest(generate_series(date_trunc('minute', min(ts)), max(ts), INTERVAL 1 MINUTE)) AS eval_ts
    FROM metric_samples
)
WHERE eval_ts >= first_ts
