WITH versions(version_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2025-03-14 21:00:00'), (2, TIMESTAMPTZ '2025-03-15 00:00:00'),
           (3, TIMESTAMPTZ '2025-03-15 03:00:00'), (4, TIMESTAMPTZ 'infinity')
), customers AS (
    SELECT version_no, user_id, count(*) AS n_orders, coalesce(sum(amount::DECIMAL(18, 2)), 0) AS spend,
           CASE WHEN spend >= 5000 THEN 5000 WHEN spend >= 1000 THEN 1000 WHEN spend >= 500 THEN 500 ELSE 0 END AS segment
    FROM shop_orders JOIN versions ON received_at < cutoff
    WHERE status = 'placed'
    GROUP BY version_no, user_id
)
SELECT c.version_no, b.segment AS previous_segment, c.segment, count(*) AS n_users,
       sum(c.n_orders)::BIGINT AS lifetime_orders, sum(c.spend)::DOUBLE AS lifetime_spend
FROM customers c
LEFT JOIN customers b ON b.version_no = c.version_no - 1 AND b.user_id IS NOT DISTINCT FROM c.user_id
GROUP BY ALL
