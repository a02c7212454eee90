SELECT lead_id, count(*) FILTER (event_timestamp::DATE < DATE '2025-04-01') AS n_events,
       count(*) FILTER (
           origin = 'activity' AND activity_type = 'crm_sync' AND event_timestamp::DATE BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
       ) > 0 AS converted
FROM ${staged_events}
GROUP BY lead_id
HAVING n_events > 0
