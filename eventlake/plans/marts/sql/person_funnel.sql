WITH persons AS (
    SELECT count(DISTINCT p.source_id) AS n_leads, count(e.source_id) AS n_events, coalesce(max(own_stage), 0) AS stage
    FROM ${persons_by_contact_or_typo} p LEFT JOIN ${staged_events} e ON e.lead_id = p.source_id
    GROUP BY person_id
)
SELECT stage, count(*) AS n_persons, sum(n_leads)::BIGINT AS n_leads, sum(n_events)::BIGINT AS n_events
FROM persons GROUP BY stage
