-- The order line fact with statuses and channels in capitals and without outer spaces.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT i.order_item_id, i.order_id, h.order_datetime, upper(trim(h.order_status, ' ')) AS order_status,
       upper(trim(h.channel, ' ')) AS channel, h.customer_id, i.variant_id, i.qty, i.line_total
FROM items i JOIN headers h ON i.order_id = h.order_id
