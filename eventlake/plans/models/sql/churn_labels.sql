SELECT lead_id, count(*) FILTER (event_timestamp::DATE BETWEEN DATE '2025-04-01' AND DATE '2025-04-30') = 0 AS churned
FROM ${staged_events}
WHERE is_engagement
GROUP BY lead_id
HAVING count(*) FILTER (event_timestamp::DATE BETWEEN DATE '2025-03-02' AND DATE '2025-03-31') > 0
