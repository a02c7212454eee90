SELECT date_trunc('hour', event_time) AS window_start, count(DISTINCT user_id) AS unique_buyers,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM ${placed_orders}
GROUP BY ALL
