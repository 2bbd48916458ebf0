-- All lines, whatever their status, of the order that holds the line at offset 500,000 of all
-- lines sorted by order, or the last line if there are fewer.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), lines AS (
  SELECT i.order_id, i.variant_id, i.qty, i.line_total, h.order_number, h.order_status, h.channel
  FROM items i JOIN headers h ON i.order_id = h.order_id
)
SELECT order_number, order_status, channel, variant_id, qty, line_total
FROM lines
WHERE order_id = (
  SELECT max(order_id) FROM (SELECT order_id FROM lines ORDER BY order_id LIMIT 500001))
ORDER BY variant_id, qty, line_total
