WITH landing AS (
  SELECT event_time,
         CASE WHEN event_type IN ('NULL', 'null') THEN NULL ELSE event_type END AS event_type,
         category_id, category_id,
         CASE WHEN coalesce(brand, 'other') IN ('NULL', 'null') THEN NULL ELSE coalesce(brand, 'other') END AS brand,
         price, user_id,
         CASE WHEN user_session IN ('NULL', 'null') THEN NULL ELSE user_session END AS user_session,
         file_id
  FROM shop_events
),
file_load AS (
  SELECT f.file_id,
         (SELECT r.load_id FROM load_runs r WHERE r.run_at >= f.arrived_at ORDER BY r.run_at LIMIT 1) AS load_id,
         (SELECT r.run_at FROM load_runs r WHERE r.run_at >= f.arrived_at ORDER BY r.run_at LIMIT 1) AS run_at
  FROM inbox_files f
),
batches AS (
  SELECT l.*, fl.load_id, fl.run_at FROM landing l LEFT JOIN file_load fl ON fl.file_id = l.file_id
),
a AS (SELECT * FROM batches WHERE run_at <= TIMESTAMP '2024-02-15 01:15:00'),
b AS (SELECT * FROM batches WHERE run_at > TIMESTAMP '2024-02-15 01:15:00')
SELECT DISTINCT category_id FROM a
UNION ALL
SELECT category_id FROM (SELECT DISTINCT category_id FROM b) s
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT category_id FROM a) d WHERE d.category_id = s.category_id)
