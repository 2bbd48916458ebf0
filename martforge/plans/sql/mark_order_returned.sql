-- The order line fact after marking the highest order id RETURNED.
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
)
SELECT order_item_id, order_id, order_number, order_datetime,
       CASE WHEN order_id = (SELECT max(order_id) FROM f) THEN 'RETURNED' ELSE order_status END AS order_status,
       channel, customer_id, variant_id, line_total
FROM f
