-- Cart line fact: each current cart line with its current cart.
WITH i AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), c AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT i.cart_item_id, i.cart_id, c.customer_id, c.cart_status, c.channel,
       c.created_at AS cart_created_at, c.updated_at AS cart_updated_at, c.abandoned_at,
       c.converted_order_id, i.variant_id, i.qty, i.unit_price, i.discount_amount, i.added_at,
       i.updated_at, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM i JOIN c ON i.cart_id = c.cart_id
