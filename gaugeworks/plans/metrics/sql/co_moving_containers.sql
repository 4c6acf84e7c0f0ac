WITH RECURSIVE minutes AS (
    SELECT host, container_name, date_trunc('minute', ts) AS minute_start, round(sum(used), 6) AS used
    FROM {{cpu_steps}}
    GROUP BY ALL
),
links AS (
    SELECT a.container_name AS one, b.container_name AS other
    FROM minutes a JOIN minutes b USING (host, minute_start)
    WHERE a.used IS NOT NULL AND b.used IS NOT NULL
    GROUP BY host, one, other
    HAVING count(*) >= 10 AND min(a.used) < max(a.used) AND min(b.used) < max(b.used) AND corr(a.used, b.used) >= 0.9
),
reached AS (
    SELECT container_name, container_name AS partner FROM minutes
    UNION
    SELECT container_name, other FROM reached JOIN links ON partner = one
)
SELECT container_name, min(partner) AS group_name, count(*) AS group_size FROM reached GROUP BY ALL
