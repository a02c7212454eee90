SELECT * FROM ${revenue_by_category} WHERE window_start + INTERVAL 1 MINUTE <= ${orders_watermark}
