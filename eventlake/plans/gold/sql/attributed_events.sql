WITH emails AS (SELECT DISTINCT * FROM email_events_raw)
SELECT e.source_id, e.event_timestamp, e.lead_id, e.activity_type, s.source_id AS send_id, s.event_timestamp AS sent_at,
       s.campaign_id, s.variant
FROM (FROM emails WHERE activity_type IN ('email_open', 'email_click')) e
LEFT JOIN (FROM emails WHERE activity_type = 'email_sent') s
  ON s.lead_id = e.lead_id AND s.event_timestamp <= e.event_timestamp AND s.event_timestamp >= e.event_timestamp - INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY e.source_id, e.event_timestamp ORDER BY s.event_timestamp DESC, s.source_id DESC) = 1
