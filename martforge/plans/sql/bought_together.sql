-- Pairs of products by the valid orders that hold both, against chance.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), lines AS (
  SELECT i.*, h.order_datetime, h.customer_id, h.order_status NOT IN ('CANCELLED', 'RETURNED') AS valid
  FROM items i JOIN headers h ON i.order_id = h.order_id
), baskets AS (
  SELECT DISTINCT order_id, product_id FROM lines WHERE valid
), sold AS (
  SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, sa.orders AS orders_a, sb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets)
         / (CAST(sa.orders AS DOUBLE) * sb.orders) AS lift
FROM pairs JOIN sold sa ON product_a = sa.product_id JOIN sold sb ON product_b = sb.product_id
