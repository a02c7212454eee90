SELECT * FROM leads_raw QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1
