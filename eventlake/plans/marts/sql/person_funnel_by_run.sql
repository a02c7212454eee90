WITH all_leads AS (FROM leads_raw), all_activities AS (FROM activities_raw), all_emails AS (FROM email_events_raw)
SELECT 1 AS run_no, * FROM (
    WITH leads_raw AS (FROM all_leads WHERE _ingested_at < '2025-04-01'),
         activities_raw AS (FROM all_activities WHERE _ingested_at < '2025-04-01'),
         email_events_raw AS (FROM all_emails WHERE _ingested_at < '2025-04-01')
    FROM ${person_funnel}
)
UNION ALL
SELECT 2, * FROM (
    WITH leads_raw AS (FROM all_leads WHERE _ingested_at < '2025-04-30'),
         activities_raw AS (FROM all_activities WHERE _ingested_at < '2025-04-30'),
         email_events_raw AS (FROM all_emails WHERE _ingested_at < '2025-04-30')
    FROM ${person_funnel}
)
UNION ALL
SELECT 3, * FROM ${person_funnel}
