WITH sides AS (
    SELECT home_id, {{time_of_text}} AS ts, 1 AS filed, 0 AS sent FROM {{accepted_records}}
    UNION ALL
    SELECT home_id, ts, 0, 1 FROM {{typed_messages}} WHERE home_id IS NOT NULL
),
times AS (SELECT home_id, ts, sum(filed) AS filed, sum(sent) AS sent FROM sides WHERE ts IS NOT NULL GROUP BY ALL)
SELECT home_id, ts::DATE AS record_date, sum(least(filed, sent))::BIGINT AS matched_readings,
       sum(greatest(filed - sent, 0))::BIGINT AS only_in_files, sum(greatest(sent - filed, 0))::BIGINT AS only_in_topic
FROM times
GROUP BY ALL
