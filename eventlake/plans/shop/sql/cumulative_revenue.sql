SELECT window_start, window_start + to_minutes(minutes) AS window_end, category,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS cumulative_revenue
FROM (SELECT *, date_trunc('hour', event_time) AS window_start, unnest(range(1, 61)) AS minutes FROM ${placed_orders})
WHERE event_time < window_start + to_minutes(minutes)
GROUP BY ALL
