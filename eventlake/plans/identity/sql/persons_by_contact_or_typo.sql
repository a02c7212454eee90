WITH RECURSIVE typos AS MATERIALIZED (
    SELECT left_id, right_id FROM ${colleague_agreements} WHERE name_agrees AND email_agrees
), edges AS MATERIALIZED (
    SELECT one, other FROM ${shared_contacts}
    UNION SELECT left_id, right_id FROM typos
    UNION SELECT right_id, left_id FROM typos
), reached(source_id, person_id) AS (
    SELECT DISTINCT source_id, source_id FROM leads_raw
    UNION SELECT other, person_id FROM reached JOIN edges ON one = source_id WHERE person_id < other
)
SELECT source_id, min(person_id) AS person_id FROM reached GROUP BY ALL
