WITH known AS (
    SELECT company_key, event_timestamp, last_value(industry IGNORE NULLS) OVER so_far AS industry,
           last_value(employees IGNORE NULLS) OVER so_far AS employees
    FROM (SELECT DISTINCT *, lower(trim(company, ' ')) AS company_key FROM leads_raw)
    WHERE company_key <> ''
    WINDOW so_far AS (PARTITION BY company_key ORDER BY event_timestamp, source_id)
    QUALIFY row_number() OVER (PARTITION BY company_key, event_timestamp ORDER BY source_id DESC) = 1
), changes AS (
    FROM known
    QUALIFY lag([industry, employees::VARCHAR]) OVER (PARTITION BY company_key ORDER BY event_timestamp)
            IS DISTINCT FROM [industry, employees::VARCHAR]
)
SELECT company_key, event_timestamp AS valid_from,
       lead(event_timestamp) OVER (PARTITION BY company_key ORDER BY event_timestamp) AS valid_to,
       valid_to IS NULL AS is_current, industry, employees
FROM changes
