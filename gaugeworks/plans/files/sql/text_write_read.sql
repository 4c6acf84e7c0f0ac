SELECT file_path, file_text IS NOT NULL AS was_found, file_text, strlen(file_text) AS byte_count
FROM text_writes
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY was_found DESC, written_at DESC, write_id DESC) = 1
