SELECT event_time, event_type, product_id, category_id, brand, price, user_id, user_session, file_id FROM shop_events
