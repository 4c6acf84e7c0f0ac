-- One row per reading and room.
SELECT reading_id, home_id, ts, landed_at,
       unnest(['salon', 'chambre', 'bureau', 'exterieur']) AS room,
       unnest([1, 2, 3, 4]) AS room_no,
       unnest([temperature_salon, temperature_chambre, temperature_bureau, temperature_exterieur]) AS temperature,
       unnest([humidity_salon, humidity_chambre, humidity_bureau, humidity_exterieur]) AS humidity,
       unnest([air_salon, air_chambre, air_bureau, air_exterieur]) AS air
FROM {{finite_readings}}
