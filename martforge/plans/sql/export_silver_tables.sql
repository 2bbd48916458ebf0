-- Rows and kept columns of each exported silver table (pan, gstin and _loaded_at dropped).
WITH i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), h AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), f AS (
  SELECT i.*, h.order_number, h.order_datetime, h.order_status, h.channel, h.customer_id,
         h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
  FROM i JOIN h ON i.order_id = h.order_id
), ci AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), c AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), cf AS (
  SELECT ci.*, c.created_at AS cart_created_at, c.cart_status, c.channel AS cart_channel
  FROM ci JOIN c ON ci.cart_id = c.cart_id
), p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), v AS (
  SELECT variant_id, product_id FROM product_variants
  QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
)
SELECT 'dim_customer' AS table_name, CAST((SELECT count(DISTINCT customer_id) FROM customers) AS BIGINT) AS rows, 12 AS column_count
UNION ALL SELECT 'dim_product', CAST((SELECT count(*) FROM v WHERE product_id IN (SELECT product_id FROM products)) AS BIGINT), 17
UNION ALL SELECT 'fact_order_items', CAST((SELECT count(*) FROM f) AS BIGINT), 19
UNION ALL SELECT 'fact_payments', CAST((SELECT count(*) FROM p) AS BIGINT), 7
UNION ALL SELECT 'fact_cart_items', CAST((SELECT count(*) FROM cf) AS BIGINT), 15
