WITH checked AS (
    SELECT *,
           try_cast(regexp_extract(step_text, '^(\d+)[smh]?$', 1) AS DOUBLE)
               * CASE right(step_text, 1) WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END AS step,
           (usage_kind IN ('cpu', 'memory') AND (is_instant OR range_start <= range_end AND step > 0))
               IS TRUE AS is_valid
    FROM metric_requests
),
asked AS (
    SELECT request_id, usage_kind, asked_at AS eval_ts FROM checked WHERE is_valid AND is_instant
    UNION ALL
    SELECT request_id, usage_kind, unnest(generate_series(range_start, range_end, to_seconds(least(step, 1e12))))
    FROM checked
    WHERE is_valid AND NOT is_instant
),
times AS (SELECT DISTINCT eval_ts FROM asked),
usages (usage_kind, container_name, eval_ts, usage_value) AS (
    SELECT 'cpu', * FROM {{cpu_at_times}} UNION ALL SELECT 'memory', * FROM {{memory_at_times}}
)
SELECT request_id, CASE WHEN NOT is_valid THEN 'invalid' WHEN eval_ts IS NULL THEN 'empty' ELSE 'ok' END AS outcome,
       eval_ts, container_name, usage_value
FROM checked LEFT JOIN (SELECT * FROM asked JOIN usages USING (usage_kind, eval_ts)) USING (request_id)
