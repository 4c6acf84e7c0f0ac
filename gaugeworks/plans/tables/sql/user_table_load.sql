SELECT (row_number() OVER (ORDER BY user_id, nombre, email))::INT AS preview_no, user_id, nombre, email,
       count(*) OVER () AS table_rows
FROM shop_users
QUALIFY preview_no <= 5
