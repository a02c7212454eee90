SELECT date_trunc('hour', event_time) AS window_start, product_id,
       count(*) FILTER (stream_name = 'pageviews') AS view_count,
       coalesce(sum(quantity) FILTER (action = 'add'), 0)::BIGINT AS added,
       coalesce(sum(quantity) FILTER (action = 'remove'), 0)::BIGINT AS removed,
       count(*) FILTER (status = 'placed') AS num_orders,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DOUBLE AS total_revenue
FROM ${shop_events}
WHERE event_time IS NOT NULL AND (stream_name = 'pageviews' OR action IN ('add', 'remove') OR status = 'placed')
GROUP BY ALL
