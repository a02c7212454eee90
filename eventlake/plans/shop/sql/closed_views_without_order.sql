SELECT DISTINCT * FROM ${unconverted_views}
WHERE event_time + INTERVAL 11 MINUTE < least(${views_watermark}, ${orders_watermark})
