-- Converted carts that carry no order id, per channel.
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
)
SELECT channel,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED') AS BIGINT) AS converted_carts,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED' AND converted_order_id IS NOT NULL) AS BIGINT) AS linked,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED' AND converted_order_id IS NULL) AS BIGINT) AS unlinked
FROM per_cart
GROUP BY channel
ORDER BY channel
