SELECT source_id, event_timestamp, _ingested_at, nullif(lower(trim(company, ' ')), '') AS company,
       nullif(lower(trim(full_name, ' ')), '') AS full_name, nullif(lower(trim(email, ' ')), '') AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
FROM leads_raw
