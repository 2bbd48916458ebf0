-- Rows of the daily sales mart that differ between what had landed before December 2025 and all that landed.
WITH earlier_lines AS (
  SELECT i.order_id, i.qty, i.line_taxable, i.discount_line, i.gst_line_total, i.line_total,
         h.order_status AS status, h.channel, CAST(h.order_datetime AS DATE) AS day,
         h.order_status NOT IN ('CANCELLED', 'RETURNED') AS valid
  FROM (SELECT * FROM order_items
        WHERE _ingested_at < TIMESTAMP '2025-12-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1) i
  JOIN (SELECT * FROM shop_orders
        WHERE _ingested_at < TIMESTAMP '2025-12-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1) h
    ON i.order_id = h.order_id
), earlier AS (
  SELECT day, channel, count(DISTINCT order_id) FILTER (valid) AS orders, sum(line_total) FILTER (valid) AS revenue,
         row(sum(qty) FILTER (valid), sum(line_taxable) FILTER (valid), sum(discount_line) FILTER (valid),
             sum(gst_line_total) FILTER (valid), count(DISTINCT order_id) FILTER (status = 'CANCELLED'),
             sum(line_total) FILTER (status = 'CANCELLED'), count(DISTINCT order_id) FILTER (status = 'RETURNED'),
             sum(line_total) FILTER (status = 'RETURNED')) AS others
  FROM earlier_lines GROUP BY day, channel
), later_lines AS (
  SELECT i.order_id, i.qty, i.line_taxable, i.discount_line, i.gst_line_total, i.line_total,
         h.order_status AS status, h.channel, CAST(h.order_datetime AS DATE) AS day,
         h.order_status NOT IN ('CANCELLED', 'RETURNED') AS valid
  FROM (SELECT * FROM order_items
        QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1) i
  JOIN (SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1) h
    ON i.order_id = h.order_id
), later AS (
  SELECT day, channel, count(DISTINCT order_id) FILTER (valid) AS orders, sum(line_total) FILTER (valid) AS revenue,
         row(sum(qty) FILTER (valid), sum(line_taxable) FILTER (valid), sum(discount_line) FILTER (valid),
             sum(gst_line_total) FILTER (valid), count(DISTINCT order_id) FILTER (status = 'CANCELLED'),
             sum(line_total) FILTER (status = 'CANCELLED'), count(DISTINCT order_id) FILTER (status = 'RETURNED'),
             sum(line_total) FILTER (status = 'RETURNED')) AS others
  FROM later_lines GROUP BY day, channel
)
SELECT CAST(strftime(coalesce(a.day, b.day), '%Y%m%d') AS INTEGER) AS date_key, coalesce(a.channel, b.channel) AS channel,
       CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(a.orders AS INTEGER) AS orders_before, CAST(b.orders AS INTEGER) AS orders_after,
       CASE WHEN a.day IS NOT NULL THEN CAST(coalesce(a.revenue, 0) AS DECIMAL(16,2)) END AS revenue_before,
       CASE WHEN b.day IS NOT NULL THEN CAST(coalesce(b.revenue, 0) AS DECIMAL(16,2)) END AS revenue_after
FROM earlier a FULL JOIN later b ON a.day = b.day AND a.channel = b.channel
WHERE a.day IS NULL OR b.day IS NULL OR a.orders <> b.orders OR a.revenue IS DISTINCT FROM b.revenue
   OR a.others IS DISTINCT FROM b.others
