WITH dates AS (
    SELECT unnest([DATE '2025-02-01', DATE '2025-03-01', DATE '2025-04-01', DATE '2025-05-01']) AS as_of
), standings AS (
    SELECT as_of, lead_id, max(own_stage) AS stage FROM ${staged_events} JOIN dates ON event_timestamp::DATE < as_of GROUP BY ALL
)
SELECT as_of, stage, count(lead_id) AS n_leads, n_leads / nullif(sum(n_leads) OVER (PARTITION BY as_of), 0) AS share
FROM (SELECT as_of, unnest(range(7))::INT AS stage FROM dates) LEFT JOIN standings USING (as_of, stage)
GROUP BY as_of, stage
