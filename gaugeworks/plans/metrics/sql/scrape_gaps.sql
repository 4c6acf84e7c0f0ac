SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS gap_start, ts AS gap_end,
       floor(epoch(ts - gap_start) / 5 + 0.5)::BIGINT - 1 AS missed_scrapes,
       epoch(ts - gap_start) > 300 AS beyond_lookback
FROM (SELECT DISTINCT host, ts FROM metric_samples)
QUALIFY epoch(ts - gap_start) >= 7.5
