-- Customers, orders and revenue per month of the first valid order and month since.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), lines AS (
  SELECT i.*, h.order_datetime, h.customer_id, h.order_status NOT IN ('CANCELLED', 'RETURNED') AS valid
  FROM items i JOIN headers h ON i.order_id = h.order_id
), bought AS (
  SELECT *, CAST(date_trunc('month', order_datetime) AS DATE) AS month FROM lines
  WHERE valid AND customer_id IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS net_revenue,
       count(DISTINCT customer_id) / CAST(cohort_size AS DOUBLE) AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
