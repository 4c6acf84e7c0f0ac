SELECT topic, partition_id, msg_key, msg_offset, msg_value, count(*) OVER w AS versions
FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_key IS NOT NULL)
WINDOW w AS (PARTITION BY topic, partition_id, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER w AND msg_value IS NOT NULL
