SELECT source_id, event_timestamp FROM activities_raw UNION SELECT source_id, event_timestamp FROM email_events_raw
