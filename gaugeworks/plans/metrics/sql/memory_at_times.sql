SELECT container_name, eval_ts, sum(latest) AS rss_bytes
FROM {{series_at_times}}
WHERE metric = 'container_memory_rss' AND container_name != ''
GROUP BY ALL
