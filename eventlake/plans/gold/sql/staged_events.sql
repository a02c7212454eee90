SELECT *, CASE
    WHEN activity_type IN ('lead_created', 'form_fill') THEN 1
    WHEN activity_type = 'email_sent' THEN 2
    WHEN activity_type IN ('email_open', 'email_click') THEN 3
    WHEN activity_type = 'score_change' THEN 4
    WHEN activity_type = 'mql_reached' THEN 5
    WHEN activity_type = 'crm_sync' THEN 6
    ELSE 0 END AS own_stage,
    coalesce(activity_type IN ('email_open', 'email_click', 'form_fill'), false) AS is_engagement
FROM ${distinct_events}
WHERE lead_id IS NOT NULL
