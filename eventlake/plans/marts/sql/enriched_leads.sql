WITH own AS (
    SELECT source_id, nullif(regexp_extract(lower(trim(email, ' ')), '@([^@]*)$', 1), '') AS domain,
           nullif(lower(trim(company, ' ')), '') AS company, canonical_value AS industry,
           CASE WHEN employees >= 1 THEN employees END AS employees
    FROM ${newest_leads}
    LEFT JOIN data_dictionary ON field_name = 'industry' AND raw_value = nullif(lower(trim(industry, ' ')), '')
), domains AS (
    SELECT domain, company FROM own WHERE company IS NOT NULL GROUP BY domain, company
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY domain)
), industries AS (
    SELECT company, industry FROM own WHERE industry IS NOT NULL GROUP BY company, industry
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, industry) = 1
), sizes AS (
    SELECT company, employees FROM own WHERE employees IS NOT NULL GROUP BY company, employees
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, employees) = 1
)
SELECT source_id, coalesce(o.company, d.company) AS company, coalesce(o.industry, i.industry) AS industry,
       coalesce(o.employees, s.employees) AS employees,
       [name FOR name IN [
           CASE WHEN o.company IS NULL AND d.company IS NOT NULL THEN 'company' END,
           CASE WHEN o.industry IS NULL AND i.industry IS NOT NULL THEN 'industry' END,
           CASE WHEN o.employees IS NULL AND s.employees IS NOT NULL THEN 'employees' END
       ] IF name IS NOT NULL] AS inferred
FROM own o
LEFT JOIN domains d ON d.domain = o.domain
LEFT JOIN industries i ON i.company = coalesce(o.company, d.company)
LEFT JOIN sizes s ON s.company = coalesce(o.company, d.company)
