-- The latest sample and the counter rate of every series at each eval_ts of the enclosing `times`.
WITH seen AS (
    SELECT *, lag(sample_value)
        OVER (PARTITION BY container_name, metric, host, cgroup, cpu, eval_ts ORDER BY ts) AS previous
    FROM {{finite_samples}} JOIN times ON ts > eval_ts - INTERVAL 300 SECOND AND ts <= eval_ts
),
summed AS (
    SELECT container_name, metric, host, cgroup, cpu, eval_ts, count(*) AS n, min(ts) AS first_ts, max(ts) AS sample_ts,
           arg_min(sample_value, ts) AS earliest, arg_max(sample_value, ts) AS latest,
           coalesce(sum(previous) FILTER (sample_value < previous), 0) AS lost
    FROM seen
    GROUP BY ALL
),
measured AS (
    SELECT *, latest - earliest + lost AS increase, nullif(epoch(sample_ts - first_ts), 0) AS span,
           span / (n - 1) AS gap,
           epoch(first_ts - (eval_ts - INTERVAL 300 SECOND)) AS before_first, epoch(eval_ts - sample_ts) AS after_last,
           if(before_first >= 1.1 * gap, gap / 2, before_first) AS head,
           if(after_last >= 1.1 * gap, gap / 2, after_last) AS tail,
           if(increase > 0 AND earliest >= 0, least(head, span * earliest / increase), head) AS capped_head
    FROM summed
)
SELECT *, increase * (span + capped_head + tail) / span / 300 AS rate_per_second FROM measured
