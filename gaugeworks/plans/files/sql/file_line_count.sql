SELECT file_path, len(split(regexp_replace(file_text, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), chr(10))) AS line_count
FROM {{text_write_read}}
WHERE was_found
