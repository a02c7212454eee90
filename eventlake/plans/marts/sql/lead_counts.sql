SELECT country, industry, lead_status, count(*) AS n_leads
FROM (FROM ${canonical_leads} QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1)
GROUP BY ALL
