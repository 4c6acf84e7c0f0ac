WITH fresh AS (
    SELECT * FROM {{finite_readings}}
    WHERE ts IS NOT NULL
    QUALIFY (ts <= max(ts) OVER (
        PARTITION BY home_id ORDER BY landed_at, ts, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
),
moves AS (
    SELECT reading_id, home_id, ts,
           1 - COLUMNS('humidity_(.*)')::DOUBLE
               / nullif(lag(COLUMNS('humidity_(.*)'), 4) OVER (PARTITION BY home_id ORDER BY ts), 0)::DOUBLE
               AS "change_\1"
    FROM fresh
)
SELECT * FROM moves
WHERE abs(change_salon) > 0.1 OR abs(change_chambre) > 0.1 OR abs(change_bureau) > 0.1 OR abs(change_exterieur) > 0.1
