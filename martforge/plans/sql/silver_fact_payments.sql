-- Payment fact: the current state of every payment.
WITH p AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT payment_id, order_id, payment_method, payment_status, amount, gateway_ref, paid_at,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM p
