-- The rollup merged per (day, channel) equals the valid daily channel revenue of the lines.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT CAST(h.order_datetime AS DATE) AS day,
       h.channel,
       CAST(sum(i.line_total) AS DECIMAL(38,6)) AS net_revenue,
       CAST(sum(i.qty) AS BIGINT) AS units,
       CAST(count(*) AS BIGINT) AS lines
FROM items i JOIN headers h ON i.order_id = h.order_id
WHERE h.order_status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY 1, 2
ORDER BY 1, 2
