-- Daily sales mart per order date and channel, with the cancelled and returned split.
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
)
SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
       order_date, channel,
       CAST(count(DISTINCT order_id) FILTER (WHERE is_valid) AS INTEGER) AS total_orders,
       CAST(coalesce(sum(qty) FILTER (WHERE is_valid), 0) AS BIGINT) AS total_items_sold,
       CAST(coalesce(sum(line_taxable) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS gross_revenue,
       CAST(coalesce(sum(discount_line) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_discount,
       CAST(coalesce(sum(gst_line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_tax,
       CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS net_revenue,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS INTEGER) AS cancelled_orders,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'CANCELLED'), 0) AS DECIMAL(16,2)) AS cancelled_revenue,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS INTEGER) AS returned_orders,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'RETURNED'), 0) AS DECIMAL(16,2)) AS returned_revenue,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM f
GROUP BY order_date, channel
