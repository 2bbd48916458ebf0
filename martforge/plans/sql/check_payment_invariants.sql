-- Payment mart totals add up; orders with several current payments; unknown statuses.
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
), mart AS (
  SELECT p.* FROM p WHERE p.order_id IN (SELECT order_id FROM f)
), multi AS (
  SELECT order_id FROM p GROUP BY order_id HAVING count(*) >= 2
), vals AS (
  SELECT 'status_counts' AS chk, CAST((SELECT count(*) FROM mart) AS VARCHAR) AS e,
         CAST((SELECT count(*) FROM mart WHERE payment_status IN ('SUCCESS','FAILED','PENDING','REFUNDED')) AS VARCHAR) AS a
  UNION ALL SELECT 'status_amounts',
         CAST((SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) FROM mart) AS VARCHAR),
         CAST((SELECT CAST(coalesce(sum(amount) FILTER (WHERE payment_status IN ('SUCCESS','FAILED','PENDING','REFUNDED')), 0) AS DECIMAL(38,2)) FROM mart) AS VARCHAR)
  UNION ALL SELECT 'one_payment_per_order', '0', CAST((SELECT count(*) FROM multi) AS VARCHAR)
  UNION ALL SELECT 'unknown_status', '0',
         CAST((SELECT count(*) FROM p WHERE payment_status IS NULL OR payment_status NOT IN ('SUCCESS','FAILED','PENDING','REFUNDED')) AS VARCHAR)
)
SELECT chk AS "check", e AS expected, a AS actual, e = a AS ok FROM vals ORDER BY 1
