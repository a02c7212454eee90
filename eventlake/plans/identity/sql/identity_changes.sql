WITH RECURSIVE edges AS MATERIALIZED (
    SELECT * FROM ${shared_contacts} WHERE known_since < TIMESTAMPTZ '2025-04-01 00:00:00+00'
), reached_before(source_id, person_id) AS (
    SELECT DISTINCT source_id, source_id FROM leads_raw WHERE _ingested_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    UNION SELECT other, person_id FROM reached_before JOIN edges ON one = source_id WHERE person_id < other
)
SELECT source_id, previous_person_id, person_id,
       CASE WHEN previous_person_id IS NULL THEN 'new' WHEN previous_person_id <> person_id THEN 'moved' ELSE 'unchanged' END AS map_change
FROM ${persons_by_contact}
LEFT JOIN (SELECT source_id, min(person_id) AS previous_person_id FROM reached_before GROUP BY ALL) USING (source_id)
