SELECT * FROM ${pageviews_by_category} WHERE window_start + INTERVAL 1 MINUTE <= ${views_watermark}
