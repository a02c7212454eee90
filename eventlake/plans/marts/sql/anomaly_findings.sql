WITH events AS (
    SELECT e.event_timestamp::DATE AS happened, activity_type, unnest(['campaign', 'company', 'territory']) AS dimension,
           unnest([campaign_id::VARCHAR, company, territory]) AS value
    FROM ${distinct_events} e LEFT JOIN ${newest_leads} l ON l.source_id = e.lead_id
    WHERE activity_type IS NOT NULL
), dates AS (
    SELECT unnest(generate_series(min(happened) + 7, max(happened), INTERVAL 1 DAY))::DATE AS event_date FROM events
), counted AS (
    SELECT event_date, activity_type, dimension, value,
           count(*) FILTER (happened = event_date) AS today, count(*) FILTER (happened < event_date) AS before
    FROM events JOIN dates ON happened BETWEEN event_date - 7 AND event_date
    GROUP BY ALL
)
SELECT event_date, activity_type, dimension, (sum(today) OVER finding)::BIGINT AS n_events, sum(before) OVER finding / 7 AS baseline,
       n_events > 2 * baseline OR n_events < baseline / 2 AS is_anomaly, value AS driver, (7 * today - before) / 7 AS driver_change
FROM counted
WINDOW finding AS (PARTITION BY event_date, activity_type, dimension)
QUALIFY row_number() OVER (finding ORDER BY abs(7 * today - before) DESC, value NULLS FIRST) = 1
