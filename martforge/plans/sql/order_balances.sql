-- Cost of each order against its successful, refunded and pending payments.
WITH headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), paid AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), ids AS (
  SELECT order_id FROM headers UNION SELECT order_id FROM paid
), sums AS (
  SELECT ids.order_id,
         coalesce((SELECT sum(amount) FROM paid p WHERE p.order_id = ids.order_id AND payment_status = 'SUCCESS'), 0) AS received,
         coalesce((SELECT sum(amount) FROM paid p WHERE p.order_id = ids.order_id AND payment_status = 'REFUNDED'), 0) AS refunded,
         coalesce((SELECT sum(amount) FROM paid p WHERE p.order_id = ids.order_id AND payment_status = 'PENDING'), 0) AS pending
  FROM ids
), costs AS (
  SELECT order_id, order_status,
         CASE WHEN order_status IN ('CANCELLED', 'RETURNED') THEN 0 ELSE grand_total END AS due
  FROM headers
)
SELECT s.order_id, c.order_status, CAST(coalesce(c.due, 0) AS DECIMAL(22,2)) AS due,
       CAST(received AS DECIMAL(22,2)) AS received, CAST(refunded AS DECIMAL(22,2)) AS refunded,
       CAST(pending AS DECIMAL(22,2)) AS pending, CAST(coalesce(c.due, 0) - received AS DECIMAL(22,2)) AS balance
FROM sums s LEFT JOIN costs c ON s.order_id = c.order_id
