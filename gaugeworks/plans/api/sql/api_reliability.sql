WITH hosts AS (
    SELECT if(contains(url, '://'), regexp_extract(url, '://([^/?]*)', 1), NULL) AS api_host, count(*) AS calls,
           count(*) FILTER (verdict = 'timeout') AS timeouts, count(*) FILTER (verdict = 'malformed') AS malformed,
           count(*) FILTER (verdict = 'error') AS errors,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (body_text IS NOT NULL) AS times
    FROM {{judged_calls}}
    GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(50 * len(times) + 99) // 100] AS p50_ms, times[(95 * len(times) + 99) // 100] AS p95_ms
FROM hosts
