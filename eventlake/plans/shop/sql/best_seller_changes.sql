WITH sold AS (
    SELECT * FROM shop_orders WHERE status = 'placed' AND category IS NOT NULL AND product_id IS NOT NULL
), states AS (
    SELECT state, category, product_id, count(*) AS n
    FROM (
        SELECT 'before' AS state, * FROM sold WHERE received_at < TIMESTAMPTZ '2025-03-14 20:00:00+00'
        UNION ALL SELECT 'after', * FROM sold
    )
    GROUP BY state, category, product_id
    QUALIFY row_number() OVER (PARTITION BY state, category ORDER BY n DESC, product_id) <= 5
)
SELECT s.category, s.product_id,
       if(s.state = 'before', '-', '+') || CASE WHEN o.n IS NOT NULL THEN 'U' WHEN s.state = 'before' THEN 'D' ELSE 'I' END AS op,
       s.n AS order_count
FROM states s
LEFT JOIN states o ON o.category = s.category AND o.product_id = s.product_id AND o.state <> s.state
WHERE s.n IS DISTINCT FROM o.n
