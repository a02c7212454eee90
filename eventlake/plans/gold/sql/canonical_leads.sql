SELECT DISTINCT source_id, event_timestamp, coalesce(c.canonical_value, 'unknown') AS country,
       coalesce(i.canonical_value, 'unknown') AS industry, coalesce(s.canonical_value, 'unknown') AS lead_status,
       (l.country IS NOT NULL AND c.raw_value IS NULL)::INT + (l.industry IS NOT NULL AND i.raw_value IS NULL)::INT
       + (l.lead_status IS NOT NULL AND s.raw_value IS NULL)::INT AS n_unlisted
FROM leads_raw l
LEFT JOIN data_dictionary c ON c.field_name = 'country' AND c.raw_value = lower(trim(l.country, ' '))
LEFT JOIN data_dictionary i ON i.field_name = 'industry' AND i.raw_value = lower(trim(l.industry, ' '))
LEFT JOIN data_dictionary s ON s.field_name = 'lead_status' AND s.raw_value = lower(trim(l.lead_status, ' '))
