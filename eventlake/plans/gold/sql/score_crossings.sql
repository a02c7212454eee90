WITH scores AS (
    SELECT *, sum(score_delta) OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id)::BIGINT AS score,
           sum(score_delta) OVER (PARTITION BY lead_id)::BIGINT AS final_score
    FROM (SELECT DISTINCT * FROM activities_raw)
    WHERE activity_type = 'score_change' AND lead_id IS NOT NULL AND score_delta IS NOT NULL
)
SELECT lead_id, event_timestamp AS crossed_at, score AS score_at_crossing, final_score, reported_at
FROM scores
LEFT JOIN (
    SELECT lead_id, min(event_timestamp) AS reported_at FROM activities_raw WHERE activity_type = 'mql_reached' GROUP BY ALL
) USING (lead_id)
WHERE score >= 50
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_timestamp, source_id) = 1
