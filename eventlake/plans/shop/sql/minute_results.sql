SELECT 'results.revenue' AS topic, window_start, category, num_orders AS n_events, total_revenue FROM ${revenue_by_category}
UNION ALL SELECT 'results.views', window_start, category, view_count, NULL FROM ${pageviews_by_category}
