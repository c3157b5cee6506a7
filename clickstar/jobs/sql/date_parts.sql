SELECT DISTINCT event_time, year(event_time)::INT AS year, month(event_time)::INT AS month, day(event_time)::INT AS day FROM shop_events
