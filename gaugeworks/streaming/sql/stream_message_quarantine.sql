SELECT partition_id, msg_offset,
       CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN home_id IS NULL THEN 'no_home'
            WHEN sensor_fields < 13 THEN 'missing_field'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN has_bad_measure THEN 'bad_measure'
            ELSE 'ok' END AS verdict
FROM {{typed_messages}}
