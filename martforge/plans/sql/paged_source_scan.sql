-- Current order headers in pages of 10,000 consecutive order ids.
WITH h AS (
  SELECT DISTINCT order_id FROM shop_orders
), r AS (
  SELECT order_id, row_number() OVER (ORDER BY order_id) - 1 AS pos FROM h
)
SELECT CAST(pos // 10000 AS INTEGER) AS page, min(order_id) AS first_order_id,
       max(order_id) AS last_order_id, CAST(count(*) AS INTEGER) AS rows
FROM r GROUP BY 1 ORDER BY 1
