WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2025-04-01'), (2, TIMESTAMPTZ '2025-04-30'), (3, TIMESTAMPTZ 'infinity')
), records AS (
    SELECT *, (SELECT min(run_no) FROM runs WHERE _ingested_at < cutoff) AS seen_in,
           (SELECT min(run_no) FROM runs WHERE _ingested_at < cutoff AND passes) AS passes_in
    FROM (
        SELECT 'leads' AS table_name, source_id, event_timestamp, _ingested_at, contains(email, '@') AS passes FROM leads_raw
        UNION SELECT 'campaigns', source_id, event_timestamp, _ingested_at, event_timestamp <= _ingested_at FROM campaigns_raw
    )
), merged_records AS (
    SELECT *, CASE WHEN passes_in = 2 AND bool_or(seen_in <= 2 AND passes_in IS NULL) OVER (PARTITION BY table_name)
                   THEN 3 ELSE passes_in END AS merged_in
    FROM records
), ids AS (
    SELECT table_name, source_id, min(merged_in) AS known_in FROM merged_records GROUP BY ALL
), events AS (
    SELECT event_timestamp, seen_in,
           greatest(seen_in, coalesce(l.known_in, 4), CASE WHEN activity_type = 'email_sent' THEN coalesce(c.known_in, 4) ELSE 1 END) AS passes_in
    FROM (SELECT *, (SELECT min(run_no) FROM runs WHERE _ingested_at < cutoff) AS seen_in FROM ${distinct_events}) e
    LEFT JOIN ids l ON l.table_name = 'leads' AND l.source_id = e.lead_id
    LEFT JOIN ids c ON c.table_name = 'campaigns' AND c.source_id = e.campaign_id
), judged AS (
    SELECT table_name, event_timestamp, seen_in, coalesce(passes_in, 4) AS passes_in, coalesce(merged_in, 4) AS merged_in
    FROM merged_records
    UNION ALL
    SELECT 'activities', event_timestamp, seen_in, passes_in,
           CASE WHEN passes_in = 2 AND bool_or(seen_in <= 2 AND passes_in > 2) OVER () THEN 3 ELSE passes_in END
    FROM events
)
SELECT run_no, table_name, count(*) FILTER (run_no BETWEEN seen_in AND merged_in) AS n_offered,
       count(*) FILTER (seen_in <= run_no AND run_no < passes_in) AS n_failed, run_no = 2 AND n_failed > 0 AS blocked,
       CASE WHEN table_name = 'activities' THEN count(*) FILTER (merged_in <= run_no)
            ELSE (SELECT count(*) FROM ids WHERE ids.table_name = t.table_name AND known_in <= run_no) END AS n_gold,
       max(event_timestamp) FILTER (merged_in <= run_no) AS newest_at
FROM runs CROSS JOIN (VALUES ('leads'), ('campaigns'), ('activities')) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY run_no, t.table_name
