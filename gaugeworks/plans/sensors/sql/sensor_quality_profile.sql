SELECT home_id, measure_name, count(*) AS readings, count(*) FILTER (raw IS NULL) AS null_values,
       count(*) FILTER (NOT isfinite(raw)) AS non_finite, count(*) FILTER (raw = 0) AS zero_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM {{readings_by_measure}}
GROUP BY ALL
