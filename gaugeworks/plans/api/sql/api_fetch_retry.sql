WITH calls AS (SELECT * FROM {{judged_calls}} WHERE call_no BETWEEN 1 AND 4),
last_calls AS (
    SELECT * FROM calls
    WHERE verdict = 'ok' OR call_no = 4
    QUALIFY call_no = min(call_no) OVER (PARTITION BY url)
)
SELECT request_id, url, if(url IS NULL, 0, coalesce(call_no, 4)) AS attempts,
       if(url IS NULL, 'no_url', coalesce(verdict, 'timeout')) AS outcome,
       if(verdict = 'ok', body_text, NULL) AS body_text
FROM api_requests LEFT JOIN last_calls USING (url)
