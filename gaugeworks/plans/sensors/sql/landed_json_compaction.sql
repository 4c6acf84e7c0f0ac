SELECT ts::DATE AS record_date, count(*) AS readings, count(DISTINCT home_id) AS homes,
       sum(list_count([*COLUMNS('^(temperature|humidity|air)_')]))::BIGINT AS measure_values,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{json_external_table}}
GROUP BY ALL
