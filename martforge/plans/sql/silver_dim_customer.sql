-- Customer dimension with full name and the lowest-id default address.
WITH c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at, _batch_id) = 1
), a AS (
  SELECT * FROM customer_addresses
  QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
), d AS (
  SELECT * FROM a WHERE is_default IS NOT NULL AND is_default <> 0
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id) = 1
)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.pan, c.gstin, c.created_at,
       c.first_name || ' ' || c.last_name AS full_name,
       d.address_id AS default_address_id, d.line1 AS default_line1, d.line2 AS default_line2,
       d.city_id AS default_city_id, d.pincode AS default_pincode,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM c LEFT JOIN d ON c.customer_id = d.customer_id
