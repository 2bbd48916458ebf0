-- Valid net revenue and distinct orders per calendar day of the order time.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), lines AS (
  SELECT i.order_id, i.qty, i.line_total, h.order_datetime, h.order_status
  FROM items i JOIN headers h ON i.order_id = h.order_id
)
SELECT CAST(order_datetime AS DATE) AS day,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM lines
WHERE order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY 1
ORDER BY 1
