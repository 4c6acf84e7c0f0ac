-- Whether the column json_text is strict JSON. DuckDB also accepts trailing commas, NaN and infinities.
json_valid(json_text)
AND NOT regexp_matches(regexp_replace(json_text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
