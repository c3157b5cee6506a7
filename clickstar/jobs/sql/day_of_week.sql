SELECT DISTINCT event_time, dayofweek(event_time)::INT AS day_of_week FROM shop_events
