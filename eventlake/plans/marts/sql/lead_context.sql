SELECT l.source_id AS lead_id, full_name, company, lead_status, coalesce(n_events, 0) AS n_events, last_engagement_at,
       coalesce(events[1:20], []) AS recent_events
FROM ${newest_leads} l
LEFT JOIN (
    SELECT lead_id, count(*) AS n_events, max(event_timestamp) FILTER (is_engagement) AS last_engagement_at,
           list(struct_pack(event_timestamp, activity_type) ORDER BY event_timestamp DESC, source_id DESC, origin DESC) AS events
    FROM ${staged_events}
    GROUP BY ALL
) e ON e.lead_id = l.source_id
