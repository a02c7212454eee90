SELECT source_id, event_timestamp AS valid_from, lead(event_timestamp) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       (row_number() OVER timeline)::INT AS version_no, job_title, company, lead_status
FROM (
    FROM (SELECT DISTINCT * FROM leads_raw)
    QUALIFY lag([job_title, company, lead_status]) OVER (PARTITION BY source_id ORDER BY event_timestamp)
            IS DISTINCT FROM [job_title, company, lead_status]
)
WINDOW timeline AS (PARTITION BY source_id ORDER BY event_timestamp)
