WITH revenue AS ${revenue_by_category}, grid AS (
    SELECT category, unnest(minutes) AS window_start
    FROM (SELECT DISTINCT category FROM revenue),
         (SELECT generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE) AS minutes FROM revenue)
), filled AS (
    SELECT g.*, coalesce(r.total_revenue, 0)::DECIMAL(18, 2) AS own,
           sum(own) OVER earlier AS before, count(*) OVER earlier AS n_before
    FROM grid g
    LEFT JOIN revenue r ON r.window_start = g.window_start AND r.category IS NOT DISTINCT FROM g.category
    WINDOW earlier AS (PARTITION BY g.category ORDER BY g.window_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT window_start, category, own::DOUBLE AS revenue, before::DOUBLE / 10 AS baseline,
       if(own * 10 > 2 * before, 'spike', 'drop') AS direction
FROM filled
WHERE n_before = 10 AND before > 0 AND (own * 10 > 2 * before OR own * 20 < before)
