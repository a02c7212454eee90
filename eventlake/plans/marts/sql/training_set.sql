WITH days AS (
    SELECT unnest(generate_series(DATE '2025-03-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS snapshot_date
), leads AS (
    SELECT snapshot_date, source_id AS lead_id, lead_status
    FROM leads_raw JOIN days ON greatest(event_timestamp, _ingested_at)::DATE < snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, source_id ORDER BY event_timestamp DESC) = 1
), events AS (
    SELECT l.*, activity_type, snapshot_date - event_timestamp::DATE AS age,
           is_engagement AND greatest(event_timestamp, _ingested_at)::DATE < snapshot_date AS is_known_engagement
    FROM leads l LEFT JOIN ${staged_events} USING (lead_id)
)
SELECT snapshot_date, lead_id, lead_status, count(*) FILTER (is_known_engagement AND age <= 30) AS engagements_30d,
       min(age) FILTER (is_known_engagement)::INT AS days_since_last_engagement,
       count(*) FILTER (activity_type = 'crm_sync' AND age <= 0 AND age > -30) > 0 AS converted
FROM events
GROUP BY ALL
