SELECT *, count(*) OVER (PARTITION BY industry_code) AS mart_leads
FROM (
    SELECT source_id, event_timestamp, industry_code FROM ${widened_leads}
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1
)
