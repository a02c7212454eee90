WITH log AS (
    SELECT mart, status, if(refreshed_at <= TIMESTAMPTZ '2025-04-30 12:00:00+00', refreshed_at, NULL) AS ended_at
    FROM mart_refreshes
), latest AS (
    SELECT mart, max(ended_at) FILTER (status = 'succeeded') AS last_refreshed,
           epoch_us(TIMESTAMPTZ '2025-04-30 12:00:00+00') - epoch_us(last_refreshed) AS age
    FROM log GROUP BY mart
)
SELECT mart, last_refreshed, age // 1000000 AS age_seconds, coalesce(age > 1800000000, true) AS is_stale,
       count(DISTINCT ended_at) FILTER (status = 'failed' AND coalesce(ended_at > last_refreshed, true)) AS n_failed_since
FROM latest JOIN log USING (mart)
GROUP BY ALL
