SELECT * FROM ${trending_products} WHERE window_start + INTERVAL 5 MINUTE <= ${orders_watermark}
