SELECT container_name, count(*) AS points, min(eval_ts) AS first_ts, max(eval_ts) AS last_ts,
       json_object(
           'metric', json_object('name', container_name),
           'values', list(json_array(epoch(eval_ts)::BIGINT, regexp_replace(rss_bytes::VARCHAR, '\.0$', ''))
                          ORDER BY eval_ts)
       )::VARCHAR AS json_text
FROM {{memory_usage_range}}
GROUP BY container_name
