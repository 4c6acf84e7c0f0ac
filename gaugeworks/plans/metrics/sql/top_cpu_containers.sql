WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, container_name, sum(used) AS cpu_seconds
    FROM {{cpu_steps}}
    WHERE used IS NOT NULL
    GROUP BY ALL
)
SELECT period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY round(cpu_seconds, 6) DESC, container_name))::INT
           AS cpu_rank,
       container_name, cpu_seconds
FROM periods
QUALIFY cpu_rank <= 5
