SELECT home_id, NULL::VARCHAR AS msg_key, * EXCLUDE (file_id, home_id) FROM {{accepted_records}}
