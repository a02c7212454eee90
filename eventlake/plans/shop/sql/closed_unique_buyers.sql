SELECT * FROM ${unique_buyers} WHERE window_start + INTERVAL 1 HOUR <= ${orders_watermark}
