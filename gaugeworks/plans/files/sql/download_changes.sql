SELECT download_id, uri, lag(download_id) OVER w AS previous_id,
       CASE WHEN previous_id IS NULL THEN 'first'
            WHEN payload = lag(payload) OVER w THEN 'same'
            WHEN starts_with(hex(payload), hex(lag(payload) OVER w)) THEN 'appended'
            ELSE 'rewritten' END AS change_kind,
       octet_length(payload) - octet_length(lag(payload) OVER w) AS byte_growth
FROM downloads
WHERE http_status BETWEEN 200 AND 299 AND payload IS NOT NULL
WINDOW w AS (PARTITION BY uri ORDER BY fetched_at, download_id)
