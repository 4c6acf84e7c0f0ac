SELECT row_number() OVER (ORDER BY max_air_quality DESC NULLS LAST, ts NULLS LAST, reading_id) AS air_rank, *
FROM (
    SELECT reading_id, home_id, ts, air_salon, air_chambre, air_bureau, air_exterieur,
           if(list_count([air_salon, air_chambre, air_bureau, air_exterieur]) = 4,
              greatest(air_salon, air_chambre, air_bureau, air_exterieur), NULL) AS max_air_quality
    FROM {{finite_readings}}
)
