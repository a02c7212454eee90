SELECT 'webhook' AS ingest_path, payload_id, source_id, event_timestamp, lead_id, activity_type, variant
FROM ${decoded_callbacks}
WHERE is_signed AND source_id IS NOT NULL AND event_timestamp IS NOT NULL
UNION ALL
SELECT 'export', file_id, source_id, event_timestamp,
       if(regexp_full_match(field['Lead Id'], '-?[0-9]+'), TRY_CAST(field['Lead Id'] AS BIGINT), NULL),
       field['Activity Type'], field['Variant']
FROM ${export_records}
WHERE entity = 'activities'
