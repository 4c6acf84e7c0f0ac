SELECT url, call_no, status_code, verdict FROM {{judged_calls}} WHERE body_text IS NOT NULL
