SELECT source_id, event_timestamp, email, company, lead_status,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN stored < event_timestamp THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM ${newest_leads}
LEFT JOIN (
    SELECT source_id, max(event_timestamp) AS stored FROM leads_raw
    WHERE _ingested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY ALL
) USING (source_id)
