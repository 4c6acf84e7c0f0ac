-- Each message of the sensor topic with its typed fields.
WITH fields AS (
    SELECT *, json_type = 'number' OR json_type = 'string' AND regexp_full_match(field_text, '-?\d+(\.\d+)?')
               AS is_number,
           if(is_number, try_cast(field_text AS FLOAT), NULL) AS number
    FROM {{message_fields}}
    WHERE regexp_full_match(field_name, 'timestamp|(temperature|humidity|air)_(salon|chambre|bureau|exterieur)')
),
gathered AS (
    SELECT partition_id, msg_offset, m.appended_at, home_id, msg_value, is_object, count(field_name) AS sensor_fields,
           bool_or(field_name != 'timestamp' AND NOT is_number AND field_text != '') AS has_bad_measure,
           max(field_text) FILTER (field_name = 'timestamp') AS ts_text,
           max(number) FILTER (field_name = 'temperature_salon') AS temperature_salon,
           max(number) FILTER (field_name = 'humidity_salon') AS humidity_salon,
           max(number) FILTER (field_name = 'air_salon') AS air_salon,
           max(number) FILTER (field_name = 'temperature_chambre') AS temperature_chambre,
           max(number) FILTER (field_name = 'humidity_chambre') AS humidity_chambre,
           max(number) FILTER (field_name = 'air_chambre') AS air_chambre,
           max(number) FILTER (field_name = 'temperature_bureau') AS temperature_bureau,
           max(number) FILTER (field_name = 'humidity_bureau') AS humidity_bureau,
           max(number) FILTER (field_name = 'air_bureau') AS air_bureau,
           max(number) FILTER (field_name = 'temperature_exterieur') AS temperature_exterieur,
           max(number) FILTER (field_name = 'humidity_exterieur') AS humidity_exterieur,
           max(number) FILTER (field_name = 'air_exterieur') AS air_exterieur
    FROM {{distinct_messages}} m LEFT JOIN fields USING (topic, partition_id, msg_offset)
    WHERE topic = 'sensores'
    GROUP BY ALL
)
SELECT *, {{time_of_text}} AS ts FROM gathered
