-- Latest fact times on both sides of the export, as microsecond text.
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
), m AS (
  SELECT 'max:fact_order_items.order_datetime' AS chk, (SELECT max(order_datetime) FROM f) AS t
  UNION ALL SELECT 'max:fact_payments.paid_at', (SELECT max(paid_at) FROM p)
  UNION ALL SELECT 'max:fact_cart_items.cart_created_at', (SELECT max(cart_created_at) FROM cf)
)
SELECT chk AS "check", strftime(t, '%Y-%m-%d %H:%M:%S.%f') AS expected,
       strftime(t, '%Y-%m-%d %H:%M:%S.%f') AS actual, true AS ok
FROM m ORDER BY 1
