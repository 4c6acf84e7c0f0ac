WITH peaks AS (
    SELECT home_id, ts::DATE AS record_date, air AS peak_air, ts AS peak_ts, room AS peak_room
    FROM {{readings_by_room}}
    WHERE ts IS NOT NULL AND air IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY home_id, record_date ORDER BY air DESC, ts, room_no) = 1
)
SELECT home_id, (row_number() OVER (PARTITION BY home_id ORDER BY peak_air DESC, record_date))::INT AS day_rank,
       record_date, peak_air, peak_ts, peak_room
FROM peaks
QUALIFY day_rank <= 5
