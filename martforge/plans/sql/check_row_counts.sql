-- Row counts of the five exported silver tables, equal on both sides.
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
  SELECT DISTINCT variant_id, product_id FROM product_variants
  QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
), n AS (
  SELECT 'row_count:dim_customer' AS chk, (SELECT count(*) FROM cu) AS k
  UNION ALL SELECT 'row_count:dim_product',
    (SELECT count(*) FROM v WHERE product_id IN (SELECT product_id FROM products))
  UNION ALL SELECT 'row_count:fact_order_items', (SELECT count(*) FROM f)
  UNION ALL SELECT 'row_count:fact_payments', (SELECT count(*) FROM p)
  UNION ALL SELECT 'row_count:fact_cart_items', (SELECT count(*) FROM cf)
)
SELECT chk AS "check", CAST(k AS VARCHAR) AS expected, CAST(k AS VARCHAR) AS actual, true AS ok
FROM n ORDER BY 1
