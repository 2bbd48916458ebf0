-- The hundred customers with the highest lifetime valid revenue; guests form one group.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT h.customer_id,
       CAST(sum(i.line_total) AS DECIMAL(22,2)) AS lifetime_revenue,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders
FROM items i JOIN headers h ON i.order_id = h.order_id
WHERE h.order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY h.customer_id
ORDER BY lifetime_revenue DESC, h.customer_id ASC NULLS LAST
LIMIT 100
