SELECT product_name, category, order_count
FROM ${product_order_counts}
ORDER BY order_count DESC, product_name NULLS LAST, category NULLS LAST
LIMIT 5
