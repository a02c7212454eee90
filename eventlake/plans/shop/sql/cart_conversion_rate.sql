WITH adds AS ${converted_adds}
SELECT grouped_by, group_id, count(*) AS n_adds, count(*) FILTER (converted) AS n_converted, n_converted / n_adds AS conversion_rate
FROM (
    SELECT 'user' AS grouped_by, user_id AS group_id, converted FROM adds
    UNION ALL SELECT 'product', product_id, converted FROM adds
)
GROUP BY grouped_by, group_id
