SELECT event_time, event_type, product_id, category_id, category_code, coalesce(brand, 'other') AS brand, price, user_id, user_session, file_id FROM shop_events
