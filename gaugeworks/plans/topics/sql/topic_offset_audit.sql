WITH numbered AS (
    SELECT *, msg_offset - dense_rank() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS run
    FROM topic_messages
)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) - count(DISTINCT msg_offset) AS redeliveries,
       first_offset - lag(last_offset) OVER (PARTITION BY topic, partition_id ORDER BY run) - 1 AS missing_before
FROM numbered
GROUP BY topic, partition_id, run
