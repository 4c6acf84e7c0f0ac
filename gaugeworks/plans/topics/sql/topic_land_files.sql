SELECT topic, partition_id, regexp_replace(msg_value, '[\r\n]', ' ', 'g') AS line_text
FROM (SELECT DISTINCT * FROM topic_messages)
WHERE msg_value != ''
