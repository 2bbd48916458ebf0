-- Conversion, abandonment and expiry percentages of all carts per channel.
WITH i AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), c AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), per_cart AS (
  SELECT c.cart_id, c.cart_status, c.channel, c.converted_order_id
  FROM i JOIN c ON i.cart_id = c.cart_id
  GROUP BY c.cart_id, c.cart_status, c.channel, c.converted_order_id
), g AS (
  SELECT channel, count(*) AS total_carts,
         count(*) FILTER (WHERE cart_status = 'CONVERTED') AS c,
         count(*) FILTER (WHERE cart_status = 'ABANDONED') AS a,
         count(*) FILTER (WHERE cart_status = 'EXPIRED') AS e
  FROM per_cart GROUP BY channel
)
SELECT channel, CAST(total_carts AS BIGINT) AS total_carts,
       CAST(CAST((2 * c * 10000 + total_carts) // (2 * total_carts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS conversion_pct,
       CAST(CAST((2 * a * 10000 + total_carts) // (2 * total_carts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS abandonment_pct,
       CAST(CAST((2 * e * 10000 + total_carts) // (2 * total_carts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS expiry_pct
FROM g
ORDER BY channel
