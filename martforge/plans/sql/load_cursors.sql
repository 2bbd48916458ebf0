-- Cursors after loading every landed batch: the greatest id for id cursors, the greatest
-- (updated_at, id) pair for carts and cart lines, the latest updated_at for stock.
WITH pairs AS (
  SELECT 'carts' AS t, updated_at, cart_id AS k FROM carts
  UNION ALL SELECT 'cart_items', updated_at, cart_item_id FROM cart_items
), top_pair AS (
  SELECT t, max(updated_at) AS ts FROM pairs GROUP BY t
), ts_cursor AS (
  SELECT p.t, max(p.k) AS k, tp.ts FROM pairs p JOIN top_pair tp ON p.t = tp.t AND p.updated_at = tp.ts
  GROUP BY p.t, tp.ts
)
SELECT 'customers' AS table_name, 'bronze' AS layer, 'id' AS watermark_type,
       (SELECT max(customer_id) FROM customers) AS last_id, CAST(NULL AS TIMESTAMP) AS last_timestamp,
       TIMESTAMP '2026-03-01 00:00:00' AS last_run_at
UNION ALL SELECT 'customer_addresses', 'bronze', 'id', (SELECT max(address_id) FROM customer_addresses), NULL, TIMESTAMP '2026-03-01 00:00:00'
UNION ALL SELECT 'order_items', 'bronze', 'id', (SELECT max(order_item_id) FROM order_items), NULL, TIMESTAMP '2026-03-01 00:00:00'
UNION ALL SELECT 'products', 'bronze', 'id', (SELECT max(product_id) FROM products), NULL, TIMESTAMP '2026-03-01 00:00:00'
UNION ALL SELECT 'product_variants', 'bronze', 'id', (SELECT max(variant_id) FROM product_variants), NULL, TIMESTAMP '2026-03-01 00:00:00'
UNION ALL SELECT t, 'bronze', 'timestamp', k, ts, TIMESTAMP '2026-03-01 00:00:00' FROM ts_cursor
UNION ALL SELECT 'inventory', 'bronze', 'timestamp', NULL, (SELECT max(updated_at) FROM inventory), TIMESTAMP '2026-03-01 00:00:00'
