WITH RECURSIVE edges AS MATERIALIZED ${shared_contacts}, reached(source_id, person_id) AS (
    SELECT DISTINCT source_id, source_id FROM leads_raw
    UNION SELECT other, person_id FROM reached JOIN edges ON one = source_id WHERE person_id < other
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS n_leads
FROM (SELECT source_id, min(person_id) AS person_id FROM reached GROUP BY ALL)
