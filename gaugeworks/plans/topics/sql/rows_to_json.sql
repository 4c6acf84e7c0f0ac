SELECT *, to_json(shop_users)::VARCHAR AS json_text FROM shop_users
