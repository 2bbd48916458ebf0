-- Valid orders, units and revenue per city of the delivery address; unknown addresses form one row.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), addresses AS (
  SELECT address_id, city_id FROM customer_addresses
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
)
SELECT a.city_id, CAST(count(DISTINCT h.order_id) AS BIGINT) AS orders, CAST(sum(i.qty) AS BIGINT) AS units,
       CAST(sum(i.line_total) AS DECIMAL(22,2)) AS net_revenue
FROM items i JOIN headers h ON i.order_id = h.order_id
LEFT JOIN addresses a ON h.shipping_address_id = a.address_id
WHERE h.order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY a.city_id
ORDER BY net_revenue DESC, city_id NULLS LAST
