SELECT user_id, count(*) AS lifetime_orders, sum(amount::DECIMAL(18, 2))::DOUBLE AS lifetime_spend
FROM shop_orders
WHERE status = 'placed'
GROUP BY ALL
