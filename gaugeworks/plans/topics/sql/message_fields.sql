-- The top-level fields of the messages that are JSON objects; of a repeated name, the last.
SELECT topic, partition_id, msg_offset, appended_at, field.key AS field_name, field.value ->> '$' AS field_text,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
            ELSE 'number' END AS json_type
FROM {{distinct_messages}}, json_each(if(is_object, msg_value, '{}')) AS field
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, field.key ORDER BY field.id DESC) = 1
