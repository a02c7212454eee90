SELECT DISTINCT source_id, event_timestamp, false AS is_new, email, notes, NULL::VARCHAR AS industry_code FROM leads_raw
UNION ALL
SELECT source_id, event_timestamp, true, field['Email'], field['Notes'], field['Industry Code']
FROM ${new_export_records}
WHERE entity = 'leads'
