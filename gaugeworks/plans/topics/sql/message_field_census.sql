SELECT topic, field_name, json_type, count(*) AS messages, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM {{message_fields}}
GROUP BY ALL
