WITH views AS (
    SELECT user_id, product_id, category, event_time AS viewed_at,
           greatest(event_time + INTERVAL 605 SECOND, min(received_at)) AS due_at
    FROM pageviews
    WHERE page_type = 'product' AND event_time IS NOT NULL
    GROUP BY user_id, product_id, category, event_time
), raised AS (
    SELECT v.*, min(o.received_at) AS settled_at
    FROM views v LEFT JOIN shop_orders o
      ON o.user_id = v.user_id AND o.product_id = v.product_id
     AND o.event_time BETWEEN v.viewed_at AND v.viewed_at + INTERVAL 10 MINUTE
    GROUP BY ALL
    HAVING settled_at IS NULL OR settled_at > due_at
)
SELECT user_id, product_id, category, viewed_at, '+I' AS op, due_at AS sent_at FROM raised
UNION ALL
SELECT user_id, product_id, category, viewed_at, '-D', settled_at FROM raised WHERE settled_at IS NOT NULL
