SELECT source_id, event_timestamp, first(payload_id ORDER BY received_at, payload_id) AS first_delivery_id,
       min(received_at) AS first_received_at, count(*) AS n_deliveries, count(DISTINCT payload) > 1 AS has_conflict
FROM ${decoded_callbacks}
WHERE source_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
