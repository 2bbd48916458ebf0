-- The five brand names with the most valid revenue (rounded to whole units), with units sold.
WITH i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), h AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), f AS (
  SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
         CAST(h.order_datetime AS DATE) AS order_date,
         h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
  FROM i JOIN h ON i.order_id = h.order_id
), v AS (
  SELECT * FROM product_variants
  QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at, _batch_id) = 1
), dim AS (
  SELECT v.variant_id, c.category_name, b.brand_name
  FROM v JOIN p ON v.product_id = p.product_id
  LEFT JOIN categories c ON p.category_id = c.category_id
  LEFT JOIN brands b ON p.brand_id = b.brand_id
)
SELECT dim.brand_name,
       CAST(coalesce(sum(f.qty) FILTER (WHERE f.is_valid), 0) AS BIGINT) AS units,
       CAST(round(CAST(coalesce(sum(f.line_total) FILTER (WHERE f.is_valid), 0) AS DECIMAL(38,2)), 0) AS DECIMAL(38,0)) AS revenue
FROM f LEFT JOIN dim ON f.variant_id = dim.variant_id
GROUP BY dim.brand_name
ORDER BY revenue DESC, dim.brand_name ASC NULLS LAST
LIMIT 5
