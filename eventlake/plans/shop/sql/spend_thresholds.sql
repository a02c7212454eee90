WITH running AS (
    SELECT user_id, event_time, sum(amount::DECIMAL(18, 2)) OVER (PARTITION BY user_id ORDER BY event_time) AS spend
    FROM ${placed_orders}
    WHERE user_id IS NOT NULL AND amount IS NOT NULL
)
SELECT user_id, threshold, min(event_time) AS crossed_at, arg_min(spend, event_time)::DOUBLE AS spend_at_crossing
FROM running JOIN (VALUES (500), (1000), (5000)) t(threshold) ON spend >= threshold
GROUP BY ALL
