WITH fetched AS (SELECT *, if(http_status BETWEEN 200 AND 299, payload, NULL) AS content FROM downloads),
spelled AS (SELECT *, regexp_replace(hex(content), '(..)', '\1 ', 'g') AS bytes FROM fetched)
SELECT download_id, uri, if(content IS NULL, 'failed', 'stored') AS outcome, octet_length(content) AS byte_count,
       sha256(content) AS sha256_hex,
       len(split(regexp_replace(bytes, '^((0[9A-D]|20) )+|((0[9A-D]|20) )+$', '', 'g'), '0A ')) AS line_count
FROM spelled
