WITH stored AS (
    SELECT 'activities' AS entity, * FROM ${stored_event_keys}
    UNION ALL SELECT 'leads', source_id, event_timestamp FROM leads_raw
    UNION ALL SELECT 'campaigns', source_id, event_timestamp FROM campaigns_raw
    UNION ALL SELECT 'programs', source_id, event_timestamp FROM programs_raw
)
SELECT *
FROM ${export_records} ANTI JOIN stored USING (entity, source_id, event_timestamp)
WHERE entity IN ('leads', 'activities', 'campaigns', 'programs')
  AND len(list_filter(
      [field['Lead Id'], field['Campaign Id'], field['Program Id'], field['Score Delta'], field['Employees']],
      lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) = 0
QUALIFY row_number() OVER (PARTITION BY entity, source_id, event_timestamp ORDER BY received_at, file_id, record_no) = 1
