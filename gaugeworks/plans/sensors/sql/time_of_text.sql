-- The column ts_text as a time, if it is a valid one.
if(regexp_full_match(ts_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND ts_text >= '0001',
   try_cast(ts_text AS TIMESTAMP), NULL)
