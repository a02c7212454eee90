WITH syncs AS (
    SELECT mart, (n + 1)::INT AS sync_no,
           CASE WHEN n * minutes <= 120 THEN TIMESTAMPTZ '2025-04-30 01:00:00' + to_minutes(n * minutes) ELSE 'infinity' END AS cutoff
    FROM (VALUES ('engagement', 15), ('leads', 60)) m(mart, minutes), range(120 // minutes + 2) r(n)
), emails AS (
    SELECT DISTINCT sync_no, e.* FROM email_events_raw e JOIN syncs ON mart = 'engagement' AND _ingested_at < cutoff
), responses AS (
    SELECT e.sync_no, e.activity_type, s.source_id, s.event_timestamp
    FROM (FROM emails WHERE activity_type IN ('email_open', 'email_click')) e
    JOIN (FROM emails WHERE activity_type = 'email_sent') s
      ON s.sync_no = e.sync_no AND s.lead_id = e.lead_id
     AND s.event_timestamp BETWEEN e.event_timestamp - INTERVAL 168 HOUR AND e.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY e.sync_no, e.source_id, e.event_timestamp ORDER BY s.event_timestamp DESC, s.source_id DESC) = 1
), sends AS (
    SELECT sync_no, source_id, event_timestamp, campaign_id,
           bool_or(r.activity_type = 'email_open') AS opened, bool_or(r.activity_type = 'email_click') AS clicked
    FROM (FROM emails WHERE activity_type = 'email_sent') s LEFT JOIN responses r USING (sync_no, source_id, event_timestamp)
    GROUP BY ALL
), leads AS (
    SELECT sync_no, c.*
    FROM ${canonical_leads} c JOIN leads_raw l USING (source_id, event_timestamp) JOIN syncs ON mart = 'leads' AND _ingested_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY sync_no, source_id ORDER BY event_timestamp DESC) = 1
), marts AS (
    SELECT 'engagement' AS mart, sync_no, [event_timestamp::DATE::VARCHAR, coalesce(campaign_id::VARCHAR, '')] AS grain,
           [count(*), count(*) FILTER (opened), count(*) FILTER (clicked)] AS counts
    FROM sends GROUP BY 1, 2, 3
    UNION ALL SELECT 'leads', sync_no, [country, industry, lead_status], [count(*)] FROM leads GROUP BY 1, 2, 3
), compared AS (
    SELECT mart, sync_no, a.counts AS after, b.counts AS before
    FROM marts a FULL JOIN (SELECT * REPLACE (sync_no + 1 AS sync_no) FROM marts) b USING (mart, sync_no, grain)
)
SELECT mart, sync_no, count(after) FILTER (before IS NULL) AS n_inserted, count(*) FILTER (after <> before) AS n_updated,
       count(before) FILTER (after IS NULL) AS n_deleted, count(after) AS n_rows
FROM syncs LEFT JOIN compared USING (mart, sync_no)
GROUP BY ALL
