SELECT source_id, event_timestamp, lead_id, coalesce(canonical_value, 'unknown') AS canonical_type, origin = 'webhook' AS is_new
FROM (
    SELECT origin, source_id, event_timestamp, lead_id, activity_type FROM ${distinct_events}
    UNION ALL SELECT 'webhook', source_id, event_timestamp, lead_id, activity_type FROM ${appended_callbacks}
)
LEFT JOIN data_dictionary ON field_name = 'activity_type' AND raw_value = lower(trim(activity_type, ' '))
QUALIFY row_number() OVER (PARTITION BY source_id, event_timestamp ORDER BY origin) = 1
