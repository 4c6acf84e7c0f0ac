SELECT home_id, ts, COLUMNS('^(temperature|humidity|air)_') FROM {{typed_messages}} WHERE is_object
