WITH days AS (
    SELECT unnest(generate_series(DATE '2025-02-01', DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS run_date
), mart AS (
    SELECT DISTINCT run_date, source_id AS lead_id
    FROM leads_raw JOIN days ON greatest(event_timestamp, _ingested_at)::DATE < run_date
)
SELECT run_date, lead_id,
       min(run_date - event_timestamp::DATE)
           FILTER (is_engagement AND greatest(event_timestamp, _ingested_at)::DATE < run_date)::INT AS days_since_last_engagement,
       count(*) FILTER (activity_type = 'crm_sync' AND event_timestamp::DATE - run_date BETWEEN 0 AND 29) > 0 AS converted,
       (SELECT count(*) FROM mart earlier WHERE earlier.run_date <= m.run_date - 30) AS n_examples
FROM mart m LEFT JOIN ${staged_events} USING (lead_id)
WHERE run_date >= DATE '2025-03-30'
GROUP BY run_date, lead_id
