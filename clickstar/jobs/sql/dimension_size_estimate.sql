WITH landing AS (
  SELECT event_time,
         CASE WHEN event_type IN ('NULL', 'null') THEN NULL ELSE event_type END AS event_type,
         product_id, category_id,
         CASE WHEN coalesce(brand, 'other') IN ('NULL', 'null') THEN NULL ELSE coalesce(brand, 'other') END AS brand,
         price, user_id,
         CASE WHEN user_session IN ('NULL', 'null') THEN NULL ELSE user_session END AS user_session,
         file_id
  FROM shop_events
)
SELECT 'dim_event' AS table_name, count(DISTINCT (event_type, event_time))::DOUBLE AS est_keys FROM landing WHERE event_type IS NOT NULL AND event_time IS NOT NULL
UNION ALL SELECT 'dim_product', count(DISTINCT product_id)::DOUBLE FROM landing
UNION ALL SELECT 'dim_category', count(DISTINCT category_id)::DOUBLE FROM landing
UNION ALL SELECT 'dim_brand', count(DISTINCT brand)::DOUBLE FROM landing
UNION ALL SELECT 'dim_user', count(DISTINCT (user_id, user_session))::DOUBLE FROM landing WHERE user_id IS NOT NULL AND user_session IS NOT NULL
