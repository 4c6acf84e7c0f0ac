SELECT place // 2 + 1 AS page_no, (place % 2 + 1)::INT AS slot_no, customer_name, address
FROM (SELECT *, row_number() OVER (ORDER BY customer_name, address) - 1 AS place FROM customer_addresses)
