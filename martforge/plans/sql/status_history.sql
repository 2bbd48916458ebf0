-- Periods in which an order or a payment kept its status, from all landed versions.
WITH versions AS (
  SELECT DISTINCT 'order' AS entity, order_id AS id, order_status AS status, _ingested_at AS seen_at FROM shop_orders
  UNION ALL
  SELECT DISTINCT 'payment', payment_id, payment_status, _ingested_at FROM payments
), starts AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY entity, id ORDER BY seen_at, status)
  QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status
)
SELECT entity, id, status, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY entity, id ORDER BY seen_at, status) AS valid_to
FROM starts
