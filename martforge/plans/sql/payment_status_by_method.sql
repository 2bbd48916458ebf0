-- Payment attempts per method by status, with the total amount of all attempts.
WITH pays AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT payment_method,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE payment_status = 'SUCCESS') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'PENDING') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE payment_status = 'REFUNDED') AS BIGINT) AS refunded,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM pays
GROUP BY payment_method
ORDER BY payment_method
