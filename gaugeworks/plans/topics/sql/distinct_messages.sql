-- Each message once, and whether its value is a JSON object.
SELECT * EXCLUDE (json_text), ({{is_strict_json}} AND regexp_matches(json_text, '^\s*\{')) IS TRUE AS is_object
FROM (SELECT DISTINCT *, msg_value AS json_text FROM topic_messages)
