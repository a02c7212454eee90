SELECT DISTINCT 'activity' AS origin, * FROM activities_raw
UNION ALL BY NAME SELECT DISTINCT 'email' AS origin, * FROM email_events_raw
