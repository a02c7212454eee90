SELECT entity, source_id, event_timestamp,
       if(entity = 'activities' AND starts_with(field['Activity Type'], 'email_'), 'email_events_raw', entity || '_raw') AS bronze_table,
       file_id, record_no
FROM ${new_export_records}
