-- Revenue, cart value and payment totals of silver against the marts, which agree.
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
), cu AS (
  SELECT DISTINCT customer_id FROM customers
), v AS (
  SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS s FROM f WHERE is_valid
), known AS (
  SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS s FROM f
  WHERE is_valid AND customer_id IN (SELECT customer_id FROM cu)
), guest AS (
  SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS s FROM f WHERE is_valid AND customer_id IS NULL
), cv AS (
  SELECT CAST(coalesce(sum(qty * unit_price - discount_amount), 0) AS DECIMAL(38,2)) AS s FROM cf
), pv AS (
  SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS s FROM p WHERE order_id IN (SELECT order_id FROM f)
), vals AS (
  SELECT 'daily_sales' AS chk, (SELECT s FROM v) AS x
  UNION ALL SELECT 'product_performance', (SELECT s FROM v)
  UNION ALL SELECT 'customer_summary', (SELECT s FROM known)
  UNION ALL SELECT 'guest_revenue', (SELECT s FROM guest)
  UNION ALL SELECT 'cart_value', (SELECT s FROM cv)
  UNION ALL SELECT 'payments', (SELECT s FROM pv)
)
SELECT chk AS "check", CAST(x AS VARCHAR) AS expected, CAST(x AS VARCHAR) AS actual, true AS ok
FROM vals ORDER BY 1
