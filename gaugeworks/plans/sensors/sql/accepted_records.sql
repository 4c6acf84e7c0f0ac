-- The records of the acceptable CSV files, as text.
SELECT file_id, home_id,
       cells[list_position(header, 'timestamp')] AS ts_text,
       cells[list_position(header, 'temperature_salon')] AS temperature_salon,
       cells[list_position(header, 'humidity_salon')] AS humidity_salon,
       cells[list_position(header, 'air_salon')] AS air_salon,
       cells[list_position(header, 'temperature_chambre')] AS temperature_chambre,
       cells[list_position(header, 'humidity_chambre')] AS humidity_chambre,
       cells[list_position(header, 'air_chambre')] AS air_chambre,
       cells[list_position(header, 'temperature_bureau')] AS temperature_bureau,
       cells[list_position(header, 'humidity_bureau')] AS humidity_bureau,
       cells[list_position(header, 'air_bureau')] AS air_bureau,
       cells[list_position(header, 'temperature_exterieur')] AS temperature_exterieur,
       cells[list_position(header, 'humidity_exterieur')] AS humidity_exterieur,
       cells[list_position(header, 'air_exterieur')] AS air_exterieur
FROM (SELECT file_id, home_id, header, unnest(body) AS cells FROM {{parsed_files}} WHERE verdict = 'ok')
