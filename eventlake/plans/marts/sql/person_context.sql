WITH owners AS MATERIALIZED (SELECT source_id AS lead_id, person_id FROM ${persons_by_contact_or_typo}),
leads AS (SELECT person_id, list(lead_id ORDER BY lead_id) AS lead_ids FROM owners GROUP BY ALL),
events AS (
    SELECT person_id, count(*) AS n_events, max(event_timestamp) FILTER (is_engagement) AS last_engagement_at
    FROM ${staged_events} JOIN owners USING (lead_id) GROUP BY ALL
), sends AS (
    SELECT person_id, count(*) AS n_sends, count(*) FILTER (n_clicks > 0) AS n_clicked,
           list_sort(list_distinct(list(program_id) FILTER (n_clicks > 0))) AS clicked_programs
    FROM ${email_engagement} JOIN owners USING (lead_id) LEFT JOIN ${newest_campaigns} USING (campaign_id)
    GROUP BY ALL
)
SELECT person_id, lead_ids, coalesce(n_events, 0) AS n_events, last_engagement_at, coalesce(n_sends, 0) AS n_sends,
       coalesce(n_clicked, 0) AS n_clicked, coalesce(clicked_programs, []) AS clicked_programs
FROM leads LEFT JOIN events USING (person_id) LEFT JOIN sends USING (person_id)
