WITH sides AS (
    SELECT home_id, ts, COLUMNS('^(temperature|humidity|air)_'), false AS is_source
    FROM {{finite_readings}}
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY landed_at DESC, reading_id DESC) = 1
    UNION ALL
    SELECT home_id, ts, COLUMNS('^(temperature|humidity|air)_'), true
    FROM {{typed_messages}}
    WHERE ts IS NOT NULL AND home_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY home_id, ts ORDER BY appended_at DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT * EXCLUDE (is_source),
       CASE WHEN count(*) OVER (PARTITION BY home_id, ts) = 2 THEN 'updated'
            WHEN is_source THEN 'inserted'
            ELSE 'kept' END AS merge_action
FROM sides
QUALIFY is_source OR merge_action = 'kept'
