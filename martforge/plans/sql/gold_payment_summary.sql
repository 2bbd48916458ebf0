-- Payment mart per order date, order channel and payment method.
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
  SELECT DISTINCT order_id, order_date, channel FROM f
), p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
       o.order_date, o.channel, p.payment_method,
       CAST(count(*) AS INTEGER) AS total_payments,
       CAST(count(*) FILTER (WHERE payment_status = 'SUCCESS') AS INTEGER) AS success_payments,
       CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS INTEGER) AS failed_payments,
       CAST(count(*) FILTER (WHERE payment_status = 'PENDING') AS INTEGER) AS pending_payments,
       CAST(count(*) FILTER (WHERE payment_status = 'REFUNDED') AS INTEGER) AS refunded_payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'SUCCESS'), 0) AS DECIMAL(18,2)) AS success_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'FAILED'), 0) AS DECIMAL(18,2)) AS failed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'PENDING'), 0) AS DECIMAL(18,2)) AS pending_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'REFUNDED'), 0) AS DECIMAL(18,2)) AS refunded_amount,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM p JOIN o ON p.order_id = o.order_id
GROUP BY 1, 2, 3, 4
