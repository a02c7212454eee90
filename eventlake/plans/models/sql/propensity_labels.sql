SELECT DISTINCT source_id AS lead_id, source_id IN (
    SELECT lead_id FROM activities_raw
    WHERE activity_type = 'crm_sync' AND lead_id IS NOT NULL AND event_timestamp::DATE BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
) AS converted
FROM leads_raw
WHERE event_timestamp::DATE < DATE '2025-04-01'
