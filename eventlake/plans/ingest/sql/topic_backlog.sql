SELECT topic, count(DISTINCT (c.source_id, c.event_timestamp)) AS n_accepted,
       count(DISTINCT (c.source_id, c.event_timestamp)) FILTER (s.source_id IS NULL) AS n_pending,
       min(received_at) FILTER (s.source_id IS NULL) AS oldest_pending_at, n_pending > 10000 AS alert
FROM ${decoded_callbacks} c
LEFT JOIN ${stored_event_keys} s ON s.source_id = c.source_id AND s.event_timestamp = c.event_timestamp
WHERE is_signed AND topic IS NOT NULL AND c.source_id IS NOT NULL AND c.event_timestamp IS NOT NULL
GROUP BY topic
