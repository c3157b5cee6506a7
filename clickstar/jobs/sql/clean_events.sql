SELECT event_time, event_type, product_id, category_id, coalesce(brand, 'other') AS brand, price, user_id, user_session FROM shop_events
