SELECT file_id, home_id,
       first(file_id) OVER (PARTITION BY home_id, coalesce(csv_text, '') ORDER BY received_at, file_id)
           AS first_file_id,
       first_file_id = file_id AS is_new, strlen(coalesce(csv_text, '')) AS byte_count
FROM sensor_files
