WITH added AS MATERIALIZED (
    SELECT source_id, event_timestamp, lead_id, activity_type, campaign_id, variant
    FROM ${decoded_callbacks} ANTI JOIN ${stored_event_keys} USING (source_id, event_timestamp)
    WHERE is_signed AND len(errors) = 0 AND activity_type <> ''
    QUALIFY row_number() OVER (PARTITION BY source_id, event_timestamp ORDER BY received_at, payload_id) = 1
), all_emails AS (
    FROM email_events_raw UNION ALL BY NAME FROM added WHERE starts_with(activity_type, 'email_')
), counted AS (
    SELECT sent_at::DATE AS event_date, campaign_id, true AS is_send, n_opens, n_clicks
    FROM (WITH email_events_raw AS (FROM all_emails) FROM ${email_engagement})
    UNION ALL
    SELECT event_timestamp::DATE, campaign_id, false, 0, 0
    FROM (SELECT DISTINCT * FROM activities_raw UNION ALL BY NAME FROM added)
    WHERE activity_type = 'form_fill'
)
SELECT event_date, campaign_id, count(*) FILTER (is_send) AS sent, count(*) FILTER (n_opens > 0) AS opened,
       count(*) FILTER (n_clicks > 0) AS clicked, count(*) FILTER (NOT is_send) AS form_fills
FROM counted
GROUP BY ALL
