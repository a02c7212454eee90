SELECT lead_id, row_number() OVER timeline AS seq, source_id, activity_type, max(own_stage) OVER timeline AS stage,
       event_timestamp AS valid_from, lead(event_timestamp) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM ${staged_events}
WINDOW timeline AS (PARTITION BY lead_id ORDER BY event_timestamp, source_id, origin)
