SELECT reading_id, if(count(air) = 4, max(air), NULL) AS max_strict, max(air) AS max_present,
       first(room ORDER BY air DESC, room_no) FILTER (air IS NOT NULL) AS worst_room
FROM {{readings_by_room}}
GROUP BY ALL
