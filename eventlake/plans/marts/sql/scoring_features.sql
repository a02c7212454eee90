SELECT lead_id, count(*) FILTER (activity_type = 'email_open') AS n_opens,
       count(*) FILTER (activity_type = 'email_click') AS n_clicks,
       count(*) FILTER (activity_type = 'form_fill') AS n_form_fills,
       max(event_timestamp) FILTER (is_engagement) AS last_engagement_at,
       (DATE '2025-05-01' - last_engagement_at::DATE)::INT AS days_since_last_engagement,
       coalesce(sum(score_delta) FILTER (activity_type = 'score_change'), 0)::BIGINT AS lead_score
FROM ${staged_events}
GROUP BY lead_id
