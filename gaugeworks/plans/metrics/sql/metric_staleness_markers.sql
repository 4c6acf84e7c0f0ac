WITH scrapes AS (
    SELECT *, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS next_scrape
    FROM (SELECT DISTINCT host, ts FROM metric_samples)
),
samples AS (
    SELECT *, lead(ts) OVER (PARTITION BY container_name, metric, host, cgroup, cpu ORDER BY ts) AS returned_ts,
           coalesce(next_scrape, (SELECT max(ts) FROM metric_samples)) >= ts + INTERVAL 7500 MILLISECOND AS missed
    FROM (SELECT DISTINCT * EXCLUDE (sample_value) FROM metric_samples) JOIN scrapes USING (host, ts)
)
SELECT container_name, metric, host, cgroup, cpu, ts AS last_ts,
       if(missed, ts + INTERVAL 5 SECOND, next_scrape) AS stale_ts,
       if(missed, 'missed_scrape', 'vanished') AS cause, returned_ts
FROM samples
WHERE missed OR next_scrape IS NOT NULL AND returned_ts IS DISTINCT FROM next_scrape
