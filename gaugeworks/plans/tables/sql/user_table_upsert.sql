SELECT user_id, nombre, email, min(batch_no) OVER (PARTITION BY user_id) AS first_batch, batch_no AS last_batch
FROM shop_users
WHERE user_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY user_id ORDER BY batch_no DESC, email DESC NULLS LAST, nombre DESC NULLS LAST) = 1
