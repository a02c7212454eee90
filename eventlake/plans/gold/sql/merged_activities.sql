SELECT origin, source_id, event_timestamp, event_timestamp::DATE AS event_date, lead_id, campaign_id,
       coalesce(canonical_value, 'unknown') AS canonical_type, _ingested_at >= TIMESTAMPTZ '2025-04-29 00:00:00+00' AS in_increment
FROM ${distinct_events}
LEFT JOIN data_dictionary ON field_name = 'activity_type' AND raw_value = lower(trim(activity_type, ' '))
