SELECT stream_name, date_trunc('hour', received_at) AS received_hour,
       list_sort(list(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT)) AS delays_ms
FROM ${shop_events}
WHERE event_time IS NOT NULL
GROUP BY ALL
