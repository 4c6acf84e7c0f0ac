SELECT * RENAME (ts_text AS "timestamp") FROM {{accepted_records}}
