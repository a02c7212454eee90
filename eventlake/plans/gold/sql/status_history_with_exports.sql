SELECT source_id, event_timestamp AS valid_from,
       lead(event_timestamp) OVER (PARTITION BY source_id ORDER BY event_timestamp) AS valid_to,
       valid_to IS NULL AS is_current, lead_status
FROM (
    FROM (
        SELECT source_id, event_timestamp, lead_status FROM leads_raw
        UNION SELECT source_id, event_timestamp, field['Lead Status'] FROM ${new_export_records} WHERE entity = 'leads'
    )
    QUALIFY lag([lead_status]) OVER (PARTITION BY source_id ORDER BY event_timestamp) IS DISTINCT FROM [lead_status]
)
