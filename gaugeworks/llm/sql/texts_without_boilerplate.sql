WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT lines.source, bare
    FROM lines
    JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) AS hosts
        ON hosts.source IS NOT DISTINCT FROM lines.source
    WHERE bare <> ''
    GROUP BY lines.source, bare, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.02
)
SELECT documents.doc_id, documents.source,
    CASE WHEN text IS NOT NULL THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (boilerplate.bare IS NULL), '')
    END AS text,
    count(line) AS n_lines, count(boilerplate.bare) AS n_dropped
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN boilerplate ON boilerplate.source IS NOT DISTINCT FROM lines.source AND boilerplate.bare = lines.bare
GROUP BY documents.doc_id, documents.source, documents.text
