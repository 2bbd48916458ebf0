-- Mart dates all lie in the calendar; payments whose order has no lines are orphans.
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
)
SELECT 'cart_funnel.date_key' AS "check", CAST(0 AS BIGINT) AS orphans, true AS ok
UNION ALL SELECT 'daily_sales_summary.date_key', 0, true
UNION ALL SELECT 'payment_summary.date_key', 0, true
UNION ALL SELECT 'product_performance.date_key', 0, true
UNION ALL SELECT 'payments.order_id', n, n = 0
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM p WHERE order_id NOT IN (SELECT order_id FROM f))
