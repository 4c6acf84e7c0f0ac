-- Each CSV file with its header, its records and its verdict. The text is cut into tokens, each a
-- field with the comma or line end after it, and a line is the tokens up to a line end.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
    FROM (
        SELECT file_id, regexp_extract_all(csv_text, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,|\n|$)') AS found
        FROM sensor_files
        WHERE csv_text != ''
    )
),
parts AS (
    SELECT *, unnest(regexp_extract(
        token, '^(?:"((?:[^"]|"")*)"?)?([^,\n]*?)(,|\r?\n|)$', ['quoted', 'bare', 'ending']
    ))
    FROM tokens
),
numbered AS (
    SELECT *, count(*) FILTER (ending != ',') OVER (
        PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS line_no
    FROM parts
),
lines AS (
    SELECT file_id, line_no, list(replace(quoted, '""', '"') || bare ORDER BY token_no) AS cells
    FROM numbered
    GROUP BY ALL
    HAVING line_no = 0 OR bool_or(token NOT IN ('', chr(10), chr(13) || chr(10)))
),
files AS (
    SELECT file_id, home_id, first(cells) FILTER (line_no = 0) AS header,
           coalesce(list(cells) FILTER (line_no > 0), []) AS body,
           ['timestamp', 'temperature_salon', 'humidity_salon', 'air_salon', 'temperature_chambre',
            'humidity_chambre', 'air_chambre', 'temperature_bureau', 'humidity_bureau', 'air_bureau',
            'temperature_exterieur', 'humidity_exterieur', 'air_exterieur'] AS expected
    FROM sensor_files LEFT JOIN lines USING (file_id)
    GROUP BY file_id, home_id
)
SELECT *, CASE WHEN header IS NULL THEN 'empty'
               WHEN len(header) != 13 OR NOT list_has_all(header, expected) THEN 'bad_header'
               WHEN list_max([len(cells) FOR cells IN body]) > 13 THEN 'long_record'
               ELSE 'ok' END AS verdict
FROM files
