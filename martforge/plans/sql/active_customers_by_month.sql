-- Distinct registered customers with a valid order line in each month.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT CAST(date_trunc('month', h.order_datetime) AS DATE) AS month,
       CAST(count(DISTINCT h.customer_id) AS BIGINT) AS active_customers
FROM items i JOIN headers h ON i.order_id = h.order_id
WHERE h.order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY 1
ORDER BY 1
