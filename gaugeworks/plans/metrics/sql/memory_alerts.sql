WITH above AS (
    SELECT *, eval_ts - to_minutes(row_number() OVER (PARTITION BY container_name ORDER BY eval_ts)) AS breach
    FROM {{memory_usage_range}}
    WHERE rss_bytes > 1073741824
)
SELECT container_name, min(eval_ts) AS pending_ts, pending_ts + INTERVAL 5 MINUTE AS firing_ts, max(eval_ts) AS last_ts,
       max(rss_bytes) AS peak_rss_bytes
FROM above
GROUP BY container_name, breach
HAVING last_ts >= firing_ts
