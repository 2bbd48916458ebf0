-- Average order value per channel: valid net revenue over valid orders, a ratio of sums.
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
), g AS (
  SELECT channel,
         CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(38,2)) AS net_revenue,
         CAST(count(DISTINCT order_id) FILTER (WHERE is_valid) AS BIGINT) AS total_orders
  FROM f GROUP BY channel
)
SELECT channel, net_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN NULL ELSE
         CAST(CAST(sign(net_revenue) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
       END AS avg_order_value
FROM g
ORDER BY avg_order_value DESC NULLS LAST, channel
