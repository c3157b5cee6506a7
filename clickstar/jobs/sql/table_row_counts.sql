WITH landing AS (
  SELECT event_time,
         CASE WHEN event_type IN ('NULL', 'null') THEN NULL ELSE event_type END AS event_type,
         product_id, category_id,
         CASE WHEN coalesce(brand, 'other') IN ('NULL', 'null') THEN NULL ELSE coalesce(brand, 'other') END AS brand,
         price, user_id,
         CASE WHEN user_session IN ('NULL', 'null') THEN NULL ELSE user_session END AS user_session,
         file_id
  FROM shop_events
),
filled AS (SELECT * REPLACE (coalesce(brand, 'other') AS brand) FROM landing)
SELECT 'dim_event' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT event_type, event_time FROM filled)
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT product_id FROM filled)
UNION ALL
SELECT 'dim_category' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT category_id FROM filled)
UNION ALL
SELECT 'dim_brand' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT brand FROM filled)
UNION ALL
SELECT 'dim_user' AS table_name, count(*) AS n_rows FROM (SELECT DISTINCT user_id, user_session FROM filled)
UNION ALL
SELECT 'fact_price', count(*) FROM filled WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND brand IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
