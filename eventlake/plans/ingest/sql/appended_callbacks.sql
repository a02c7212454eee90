SELECT source_id, event_timestamp, if(starts_with(activity_type, 'email_'), 'email_events_raw', 'activities_raw') AS bronze_table,
       payload_id AS delivery_id, lead_id, activity_type, campaign_id, variant, score_delta
FROM ${decoded_callbacks} ANTI JOIN ${stored_event_keys} USING (source_id, event_timestamp)
WHERE is_signed AND len(errors) = 0
QUALIFY row_number() OVER (PARTITION BY source_id, event_timestamp ORDER BY received_at, payload_id) = 1
