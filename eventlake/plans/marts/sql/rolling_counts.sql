SELECT origin, source_id, event_timestamp, lead_id,
       count(*) OVER (timeline RANGE INTERVAL 24 HOUR PRECEDING) AS n_events_1d,
       count(*) OVER (timeline RANGE INTERVAL 168 HOUR PRECEDING) AS n_events_7d,
       count(*) OVER (timeline RANGE INTERVAL 720 HOUR PRECEDING) AS n_events_30d
FROM ${staged_events}
WINDOW timeline AS (PARTITION BY lead_id ORDER BY event_timestamp)
