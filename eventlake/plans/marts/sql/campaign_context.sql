WITH sends AS (
    SELECT campaign_id, count(*) AS n_sends, count(DISTINCT lead_id) AS n_recipients,
           min(event_timestamp) AS first_sent_at, max(event_timestamp) AS last_sent_at
    FROM (SELECT DISTINCT * FROM email_events_raw WHERE activity_type = 'email_sent')
    GROUP BY ALL
), forms AS (
    SELECT campaign_id, sum(n)::BIGINT AS n_form_fills, list(detail ORDER BY n DESC, detail) FILTER (detail IS NOT NULL) AS forms
    FROM (
        SELECT campaign_id, detail, count(*) AS n
        FROM (SELECT DISTINCT * FROM activities_raw WHERE activity_type = 'form_fill') GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT campaign_id, campaign_name, program_name, coalesce(n_sends, 0) AS n_sends, coalesce(n_recipients, 0) AS n_recipients,
       first_sent_at, last_sent_at, coalesce(n_form_fills, 0) AS n_form_fills, coalesce(forms[1:3], []) AS top_forms
FROM ${newest_campaigns} LEFT JOIN sends USING (campaign_id) LEFT JOIN forms USING (campaign_id)
