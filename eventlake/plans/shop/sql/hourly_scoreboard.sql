WITH events AS MATERIALIZED (FROM ${decoded_messages} WHERE outcome = 'ok'), followed AS (
    SELECT *, topic = 'shop.orders' AND kind = 'placed' AS is_placed, (
        SELECT count(*) FROM events o
        WHERE o.topic = 'shop.orders' AND o.user_id = e.user_id AND o.product_id = e.product_id
          AND o.event_time BETWEEN e.event_time AND e.event_time + INTERVAL 10 MINUTE
    ) AS n_following
    FROM events e
)
SELECT date_trunc('hour', event_time) AS window_start,
       count(*) FILTER (topic = 'shop.pageviews') AS view_count,
       coalesce(sum(quantity) FILTER (topic = 'shop.cart' AND kind = 'add'), 0)::BIGINT AS added,
       coalesce(sum(quantity) FILTER (topic = 'shop.cart' AND kind = 'remove'), 0)::BIGINT AS removed,
       count(*) FILTER (is_placed) AS num_orders,
       count(DISTINCT user_id) FILTER (is_placed) AS unique_buyers,
       coalesce(round(sum(amount::DECIMAL(28, 8)) FILTER (is_placed), 2), 0)::DOUBLE AS total_revenue,
       coalesce(sum(n_following) FILTER (topic = 'shop.cart' AND kind = 'add'), 0)::BIGINT AS conversions,
       count(*) FILTER (topic = 'shop.pageviews' AND kind = 'product' AND n_following = 0) AS unconverted_views
FROM followed
GROUP BY ALL
