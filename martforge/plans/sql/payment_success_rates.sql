-- Success and failure shares of payments per method (payments of orders with lines).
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
), o AS (
  SELECT DISTINCT order_id FROM f
), p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), g AS (
  SELECT payment_method, count(*) AS total_payments,
         count(*) FILTER (WHERE payment_status = 'SUCCESS') AS s,
         count(*) FILTER (WHERE payment_status = 'FAILED') AS fl
  FROM p JOIN o ON p.order_id = o.order_id
  GROUP BY payment_method
)
SELECT payment_method, CAST(total_payments AS BIGINT) AS total_payments,
       CAST(CAST((2 * s * 10000 + total_payments) // (2 * total_payments) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS success_pct,
       CAST(CAST((2 * fl * 10000 + total_payments) // (2 * total_payments) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS failure_pct
FROM g
ORDER BY payment_method
