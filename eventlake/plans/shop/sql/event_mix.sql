SELECT *, n_events / nullif(sum(n_events) OVER (), 0) AS share
FROM (
    SELECT 'pageviews' AS stream_name, count(*) AS n_events FROM pageviews
    UNION ALL SELECT 'cart', count(*) FROM cart_events
    UNION ALL SELECT 'orders', count(*) FROM shop_orders
)
