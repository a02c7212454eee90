WITH persons AS (SELECT count(DISTINCT person_id) AS n FROM ${persons_by_contact_or_typo})
SELECT 'leads' AS table_name, 'gold' AS layer, n AS n_rows FROM persons
UNION ALL SELECT 'programs', 'gold', count(DISTINCT source_id) FROM programs_raw
UNION ALL SELECT 'campaigns', 'gold', count(DISTINCT source_id) FROM campaigns_raw
UNION ALL SELECT 'activities', 'gold', count(*) FROM ${distinct_events}
UNION ALL SELECT 'lead_journey', 'gold', count(*) FROM ${staged_events}
UNION ALL SELECT 'email_engagement', 'gold', count(*) FROM ${email_engagement}
UNION ALL SELECT 'daily_engagement', 'mart', count(*) FROM ${daily_engagement}
UNION ALL SELECT 'lead_features', 'mart', n FROM persons
