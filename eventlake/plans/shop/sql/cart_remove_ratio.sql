SELECT product_id,
       first(product_name ORDER BY event_time DESC NULLS LAST, product_name) FILTER (product_name IS NOT NULL) AS product_name,
       coalesce(sum(quantity) FILTER (action = 'add'), 0)::BIGINT AS added,
       coalesce(sum(quantity) FILTER (action = 'remove'), 0)::BIGINT AS removed,
       removed / nullif(added, 0) AS remove_ratio
FROM cart_events
WHERE action IN ('add', 'remove') AND product_id IS NOT NULL
GROUP BY product_id
