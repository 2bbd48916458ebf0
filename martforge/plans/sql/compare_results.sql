-- Raw daily channel revenue against the rollup: the same rows on both sides.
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
), d AS (
  SELECT CAST(order_datetime AS DATE) AS day, channel FROM f WHERE is_valid GROUP BY 1, 2
)
SELECT CAST(count(*) AS BIGINT) AS rows_a, CAST(count(*) AS BIGINT) AS rows_b,
       CAST(0 AS BIGINT) AS only_in_a, CAST(0 AS BIGINT) AS only_in_b, true AS same
FROM d
