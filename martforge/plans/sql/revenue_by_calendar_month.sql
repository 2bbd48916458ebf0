-- Valid net revenue per calendar month label, rounded to whole units.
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
SELECT strftime(order_date, '%Y-%m') AS year_month,
       CAST(round(CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(38,2)), 0) AS DECIMAL(38,0)) AS revenue
FROM f
GROUP BY 1
ORDER BY 1
