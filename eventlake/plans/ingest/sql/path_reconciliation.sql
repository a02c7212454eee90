SELECT event_timestamp::DATE AS event_date, count(*) FILTER (len(paths) = 2) AS n_both,
       count(*) FILTER (paths = ['webhook']) AS n_webhook_only, count(*) FILTER (paths = ['export']) AS n_export_only
FROM (SELECT source_id, event_timestamp, list(DISTINCT ingest_path) AS paths FROM ${events_of_both_paths} GROUP BY ALL)
GROUP BY ALL
