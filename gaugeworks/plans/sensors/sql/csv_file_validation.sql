SELECT file_id, verdict,
       if(header IS NULL, NULL, len([name FOR name IN expected IF NOT list_contains(header, name)]))::INT
           AS missing_fields,
       len([name FOR name IN list_distinct(header) IF NOT list_contains(expected, name)])::INT AS extra_fields,
       if(header IS NULL, NULL, len(body)) AS records,
       if(header IS NULL, NULL, len([1 FOR cells IN body IF len(cells) < len(header)])) AS short_records
FROM {{parsed_files}}
