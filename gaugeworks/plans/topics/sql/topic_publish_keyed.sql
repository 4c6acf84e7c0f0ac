SELECT 'mensaje_' || user_id AS msg_key, concat('¡Mensaje ', user_id, ' desde ', nombre, '!') AS mensaje,
       count(*) OVER () AS total_sent
FROM shop_users
WHERE user_id IS NOT NULL
