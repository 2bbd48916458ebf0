-- Calendar of every day of every whole year spanned by order, cart and payment times.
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
), ci AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), c AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), cl AS (
  SELECT * FROM c WHERE cart_id IN (SELECT cart_id FROM ci)
), p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), t AS (
  SELECT order_datetime AS ts FROM f
  UNION ALL SELECT created_at FROM cl
  UNION ALL SELECT updated_at FROM cl
  UNION ALL SELECT abandoned_at FROM cl
  UNION ALL SELECT paid_at FROM p
), b AS (
  SELECT make_date(year(min(ts)), 1, 1) AS lo, make_date(year(max(ts)), 12, 31) AS hi FROM t
), days AS (
  SELECT CAST(d AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date,
       CAST(year(full_date) AS SMALLINT) AS year,
       CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(month(full_date) AS SMALLINT) AS month,
       monthname(full_date) AS month_name,
       strftime(full_date, '%Y-%m') AS year_month,
       CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
       CAST(day(full_date) AS SMALLINT) AS day_of_month,
       CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
       dayname(full_date) AS day_name,
       isodow(full_date) >= 6 AS is_weekend,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM days
