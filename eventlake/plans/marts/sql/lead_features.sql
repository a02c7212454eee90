WITH leads AS (
    SELECT source_id AS lead_id, channel, industry, employees FROM leads_raw
    WHERE event_timestamp::DATE < DATE '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_timestamp DESC) = 1
), events AS (
    SELECT *, DATE '2025-04-01' - event_timestamp::DATE AS age FROM ${staged_events} WHERE age > 0
)
SELECT lead_id, channel, industry, employees, min(age) FILTER (is_engagement)::INT AS days_since_last_engagement,
       count(*) FILTER (is_engagement AND age <= 7) AS engagements_7d,
       count(*) FILTER (activity_type = 'email_sent' AND age <= 30) AS sends_30d,
       count(*) FILTER (activity_type = 'email_open' AND age <= 30) AS opens_30d,
       count(*) FILTER (activity_type = 'email_click' AND age <= 30) AS clicks_30d,
       count(*) FILTER (activity_type = 'form_fill' AND age <= 30) AS form_fills_30d,
       coalesce(sum(score_delta) FILTER (activity_type = 'score_change'), 0)::BIGINT AS lead_score
FROM leads LEFT JOIN events USING (lead_id)
GROUP BY ALL
