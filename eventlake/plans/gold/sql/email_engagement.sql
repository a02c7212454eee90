SELECT s.source_id AS send_id, s.event_timestamp AS sent_at, s.lead_id, s.campaign_id, s.variant,
       count(*) FILTER (e.activity_type = 'email_open') AS n_opens,
       count(*) FILTER (e.activity_type = 'email_click') AS n_clicks,
       min(e.event_timestamp) FILTER (e.activity_type = 'email_open') AS first_open_at,
       min(e.event_timestamp) FILTER (e.activity_type = 'email_click') AS first_click_at
FROM (SELECT DISTINCT * FROM email_events_raw WHERE activity_type = 'email_sent') s
LEFT JOIN ${attributed_events} e ON e.send_id = s.source_id AND e.sent_at = s.event_timestamp
GROUP BY ALL
