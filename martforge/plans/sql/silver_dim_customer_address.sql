-- Customer address dimension: one row per address, the default flag as boolean.
WITH a AS (
  SELECT * FROM customer_addresses
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
)
SELECT address_id, customer_id, address_type, line1, line2, city_id, pincode,
       CASE WHEN is_default IS NULL THEN NULL ELSE is_default <> 0 END AS is_default,
       created_at, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM a
