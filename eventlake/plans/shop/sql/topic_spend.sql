SELECT user_id, count(*) AS lifetime_orders, round(sum(amount::DECIMAL(28, 8)), 2)::DOUBLE AS lifetime_spend
FROM ${order_feed}
WHERE status = 'placed'
GROUP BY ALL
