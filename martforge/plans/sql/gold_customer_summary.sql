-- Customer mart: one row per customer, buyers or not.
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
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at, _batch_id) = 1
), agg AS (
  SELECT customer_id,
         count(DISTINCT order_id) FILTER (WHERE is_valid) AS total_orders,
         sum(qty) FILTER (WHERE is_valid) AS total_items,
         sum(line_total) FILTER (WHERE is_valid) AS net_revenue,
         min(order_date) FILTER (WHERE is_valid) AS first_order_date,
         max(order_date) FILTER (WHERE is_valid) AS last_order_date,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
         sum(line_total) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_revenue,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS returned_orders,
         sum(line_total) FILTER (WHERE order_status = 'RETURNED') AS returned_revenue
  FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
       CAST(coalesce(agg.total_orders, 0) AS INTEGER) AS total_orders,
       CAST(coalesce(agg.total_items, 0) AS BIGINT) AS total_items,
       CAST(coalesce(agg.net_revenue, 0) AS DECIMAL(16,2)) AS net_revenue,
       agg.first_order_date, agg.last_order_date,
       CAST(coalesce(agg.cancelled_orders, 0) AS INTEGER) AS cancelled_orders,
       CAST(coalesce(agg.cancelled_revenue, 0) AS DECIMAL(16,2)) AS cancelled_revenue,
       CAST(coalesce(agg.returned_orders, 0) AS INTEGER) AS returned_orders,
       CAST(coalesce(agg.returned_revenue, 0) AS DECIMAL(16,2)) AS returned_revenue,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM c LEFT JOIN agg ON c.customer_id = agg.customer_id
