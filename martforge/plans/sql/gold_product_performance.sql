-- Daily product mart per order date and variant, with product, category and brand names.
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
  SELECT v.variant_id, v.product_id, p.product_name, c.category_name, b.brand_name
  FROM v JOIN p ON v.product_id = p.product_id
  LEFT JOIN categories c ON p.category_id = c.category_id
  LEFT JOIN brands b ON p.brand_id = b.brand_id
), agg AS (
  SELECT order_date, variant_id,
       CAST(count(DISTINCT order_id) FILTER (WHERE is_valid) AS INTEGER) AS total_orders,
       CAST(coalesce(sum(qty) FILTER (WHERE is_valid), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(line_taxable) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_line) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_discount,
       CAST(coalesce(sum(gst_line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_tax,
       CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS net_revenue,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS INTEGER) AS cancelled_orders,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'CANCELLED'), 0) AS DECIMAL(16,2)) AS cancelled_revenue,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS INTEGER) AS returned_orders,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'RETURNED'), 0) AS DECIMAL(16,2)) AS returned_revenue
  FROM f GROUP BY order_date, variant_id
)
SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
       agg.order_date, agg.variant_id, dim.product_id, dim.product_name, dim.category_name,
       dim.brand_name, agg.units_sold, agg.total_orders, agg.gross_revenue, agg.total_discount,
       agg.total_tax, agg.net_revenue, agg.cancelled_orders, agg.cancelled_revenue,
       agg.returned_orders, agg.returned_revenue, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM agg LEFT JOIN dim ON agg.variant_id = dim.variant_id
