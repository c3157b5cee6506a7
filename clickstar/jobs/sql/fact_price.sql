-- A key is the rank of its natural key among all landing rows, so the facts need no dimension table.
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
numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY event_type NULLS FIRST, event_time NULLS FIRST) AS event_id,
         dense_rank() OVER (ORDER BY brand NULLS FIRST) AS brand_id,
         dense_rank() OVER (ORDER BY user_id NULLS FIRST, user_session NULLS FIRST) AS user_sk
  FROM landing
)
SELECT event_id, product_id, category_id, brand_id, user_sk, price
FROM numbered
WHERE event_type IS NOT NULL AND event_time IS NOT NULL AND brand IS NOT NULL AND user_id IS NOT NULL AND user_session IS NOT NULL
