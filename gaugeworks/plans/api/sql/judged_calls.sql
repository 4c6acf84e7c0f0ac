-- Each logged call once, with the status code in its body and its verdict.
WITH calls AS (
    SELECT *, if({{is_strict_json}}, body_text, NULL) AS body
    FROM (SELECT DISTINCT *, body_text AS json_text FROM api_responses)
),
statuses AS (
    SELECT *, (SELECT arg_max(struct_pack(type, value), id) FROM json_each(body) WHERE key = 'status_code') AS status
    FROM calls
)
SELECT url, call_no, elapsed_ms, body_text,
       if(status.type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(status.value AS DOUBLE), NULL) AS status_code,
       CASE WHEN body_text IS NULL THEN 'timeout'
            WHEN body IS NULL OR status IS NOT NULL AND status_code IS NULL THEN 'malformed'
            WHEN status_code > 400 THEN 'error'
            ELSE 'ok' END AS verdict
FROM statuses
