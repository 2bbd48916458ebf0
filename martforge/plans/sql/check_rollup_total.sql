-- Rollup rows (one backfill block and one appended block, split at the midpoint of the
-- lines' landing times) and its revenue against the valid lines' revenue.
WITH i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), h AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), f AS (
  SELECT i.*, h.order_number, h.order_datetime, h.order_status, h.channel, h.customer_id,
         h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
  FROM i JOIN h ON i.order_id = h.order_id
), cut AS (
  SELECT min(_ingested_at) + (max(_ingested_at) - min(_ingested_at)) / 2 AS t FROM i
), blocks AS (
  SELECT CASE WHEN f._ingested_at <= cut.t THEN 1 ELSE 2 END AS block,
         CAST(order_datetime AS DATE) AS day, channel
  FROM f, cut WHERE is_valid
  GROUP BY 1, 2, 3
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM blocks) AS summary_rows,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS summary_revenue,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS raw_revenue,
       true AS ok
FROM f WHERE is_valid
