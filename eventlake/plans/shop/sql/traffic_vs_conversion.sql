SELECT v.*, coalesce(o.num_orders, 0) AS num_orders, coalesce(o.num_orders, 0) / v.view_count AS conversion_rate
FROM ${pageviews_by_category} v
LEFT JOIN ${revenue_by_category} o ON o.window_start = v.window_start AND o.category IS NOT DISTINCT FROM v.category
