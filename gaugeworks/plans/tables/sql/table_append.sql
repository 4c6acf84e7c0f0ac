SELECT user_id, nombre, email, 2 * count(*) AS copies FROM shop_users GROUP BY ALL
