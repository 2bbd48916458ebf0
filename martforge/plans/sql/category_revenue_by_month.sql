-- Valid net revenue per month and product category.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), variants AS (
  SELECT * FROM product_variants
  QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
), products_now AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at, _batch_id) = 1
), dim AS (
  SELECT v.variant_id, c.category_name
  FROM variants v JOIN products_now p ON v.product_id = p.product_id
  LEFT JOIN categories c ON p.category_id = c.category_id
)
SELECT CAST(date_trunc('month', h.order_datetime) AS DATE) AS month,
       d.category_name,
       CAST(sum(i.line_total) AS DECIMAL(22,2)) AS net_revenue
FROM items i
JOIN headers h ON i.order_id = h.order_id
JOIN dim d ON i.variant_id = d.variant_id
WHERE h.order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
