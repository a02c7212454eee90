SELECT a.source_id, a.event_timestamp, a.activity_type, a.lead_id, a.campaign_id, l.company, l.lead_status,
       c.campaign_name, c.program_id, p.program_name
FROM (SELECT DISTINCT * FROM activities_raw) a
ASOF LEFT JOIN leads_raw l ON l.source_id = a.lead_id AND a.event_timestamp >= l.event_timestamp
ASOF LEFT JOIN campaigns_raw c ON c.source_id = a.campaign_id AND a.event_timestamp >= c.event_timestamp
ASOF LEFT JOIN programs_raw p ON p.source_id = c.program_id AND a.event_timestamp >= p.event_timestamp
