SELECT DISTINCT user_id, product_id, category FROM ${unconverted_views}
