SELECT * FROM ${cumulative_revenue} WHERE window_end <= ${orders_watermark}
