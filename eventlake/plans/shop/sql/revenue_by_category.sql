SELECT date_trunc('minute', event_time) AS window_start, category, count(*) AS num_orders,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM ${placed_orders}
GROUP BY ALL
