SELECT topic, coalesce(sum(copies), 0)::BIGINT AS deliveries, count(copies) AS messages,
       count(msg_key) AS keyed_messages, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
FULL JOIN (SELECT unnest(['sensores', 'test_topic']) AS topic) USING (topic)
GROUP BY ALL
