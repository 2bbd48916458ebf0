-- Carts per channel by outcome, with the value left in abandoned carts.
WITH carts_now AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), items AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), per_cart AS (
  SELECT c.cart_id, c.channel, c.cart_status, sum(i.qty * i.unit_price - i.discount_amount) AS cart_value
  FROM items i JOIN carts_now c ON i.cart_id = c.cart_id
  GROUP BY c.cart_id, c.channel, c.cart_status
)
SELECT channel,
       CAST(count(*) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE cart_status = 'ABANDONED') AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED') AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE cart_status = 'EXPIRED') AS BIGINT) AS expired,
       CAST(coalesce(sum(cart_value) FILTER (WHERE cart_status = 'ABANDONED'), 0) AS DECIMAL(38,2)) AS abandoned_value
FROM per_cart
GROUP BY channel
ORDER BY channel
