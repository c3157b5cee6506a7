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
SELECT row_number() OVER (ORDER BY brand NULLS FIRST) AS brand_id, brand FROM (SELECT DISTINCT brand FROM landing)
