SELECT stream_name, date_trunc('hour', received_at) AS received_hour, count(*) AS n_events,
       count(*) FILTER (lag_us > 0) AS n_out_of_order, count(*) FILTER (lag_us > 5000000) AS n_late,
       max(lag_us) // 1000 AS max_lag_ms
FROM (
    SELECT *, epoch_us(max(event_time) OVER (PARTITION BY stream_name ORDER BY received_at)) - epoch_us(event_time) AS lag_us
    FROM ${shop_events}
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
