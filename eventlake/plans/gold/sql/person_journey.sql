SELECT person_id, row_number() OVER timeline AS seq, lead_id, source_id, event_timestamp, activity_type,
       coalesce(lead_id <> lag(lead_id) OVER timeline, false) AS switched_lead
FROM (
    SELECT e.*, coalesce(p.person_id, e.lead_id) AS person_id
    FROM ${staged_events} e LEFT JOIN ${persons_by_contact} p ON p.source_id = e.lead_id
)
WINDOW timeline AS (PARTITION BY person_id ORDER BY event_timestamp, source_id, origin)
