WITH ordered AS (
    SELECT *, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
    FROM downloads
    WHERE http_status BETWEEN 200 AND 299 AND payload IS NOT NULL
    WINDOW w AS (PARTITION BY uri ORDER BY fetched_at, download_id)
),
counted AS (
    SELECT uri, n, download_id, fetched_at, next_at,
           replace(regexp_replace(line, '0d $', ''), ' ', '') AS line_hex, count(*) AS copies
    FROM (
        SELECT * EXCLUDE (payload),
               unnest(string_split(regexp_replace(lower(hex(payload)), '..', '\0 ', 'g'), '0a ')) AS line
        FROM ordered
    )
    GROUP BY ALL
)
SELECT uri, line_hex, copies, arg_min(download_id, n) AS first_download_id, min(fetched_at) AS valid_from,
       arg_max_null(next_at, n) AS valid_to
FROM (SELECT *, n - row_number() OVER (PARTITION BY uri, line_hex, copies ORDER BY n) AS run FROM counted)
WHERE line_hex != ''
GROUP BY uri, line_hex, copies, run
