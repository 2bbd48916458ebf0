-- Average valid order value of each customer; NULL without valid orders.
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
         sum(line_total) FILTER (WHERE is_valid) AS net_revenue,
         max(order_date) FILTER (WHERE is_valid) AS last_order_date,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS returned_orders
  FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id
), cs AS (
  SELECT c.customer_id, coalesce(agg.total_orders, 0) AS total_orders,
         CAST(coalesce(agg.net_revenue, 0) AS DECIMAL(16,2)) AS net_revenue,
         agg.last_order_date, coalesce(agg.cancelled_orders, 0) AS cancelled_orders,
         coalesce(agg.returned_orders, 0) AS returned_orders
  FROM c LEFT JOIN agg ON c.customer_id = agg.customer_id
)
SELECT customer_id, CAST(total_orders AS INTEGER) AS total_orders, net_revenue,
       CASE WHEN total_orders = 0 THEN NULL ELSE
         CAST(CAST(sign(net_revenue) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS avg_order_value
FROM cs
