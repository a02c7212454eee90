WITH events AS ${staged_events}, created AS (
    SELECT lead_id, min(event_timestamp) AS created_at FROM events WHERE activity_type = 'lead_created' GROUP BY ALL
), durations AS (
    SELECT lead_id, date_trunc('month', created_at)::DATE AS cohort_month, activity_type AS milestone,
           min(epoch_us(event_timestamp) - epoch_us(created_at)) / 3600e6 AS hours
    FROM events JOIN created USING (lead_id)
    WHERE event_timestamp >= created_at
      AND activity_type IN ('email_sent', 'email_open', 'email_click', 'score_change', 'mql_reached', 'crm_sync')
    GROUP BY ALL
)
SELECT cohort_month, milestone, count(*) AS n_leads, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM durations
GROUP BY ALL
