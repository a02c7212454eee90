SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY order_count DESC, product_name NULLS LAST, category NULLS LAST
       )::INT AS product_rank,
       product_name, category, order_count
FROM ${product_order_counts}
QUALIFY product_rank <= 5
