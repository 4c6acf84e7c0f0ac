SELECT page_no, count(*)::INT AS row_count,
       to_json(list(struct_pack(customer_name, address) ORDER BY slot_no))::VARCHAR AS page_json
FROM {{customer_table_paged}}
GROUP BY ALL
