-- Cart funnel mart per cart creation date and channel.
WITH i AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), c AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), per_cart AS (
  SELECT c.cart_id, c.cart_status, c.channel, c.created_at, c.updated_at, c.abandoned_at,
         c.converted_order_id, sum(i.qty) AS items,
         sum(i.qty * i.unit_price - i.discount_amount) AS cart_value
  FROM i JOIN c ON i.cart_id = c.cart_id
  GROUP BY c.cart_id, c.cart_status, c.channel, c.created_at, c.updated_at, c.abandoned_at, c.converted_order_id
)
SELECT CAST(year(created_at) * 10000 + month(created_at) * 100 + day(created_at) AS INTEGER) AS date_key,
       CAST(created_at AS DATE) AS cart_date, channel,
       CAST(count(*) AS INTEGER) AS total_carts,
       CAST(count(*) FILTER (WHERE cart_status = 'ACTIVE') AS INTEGER) AS active_carts,
       CAST(count(*) FILTER (WHERE cart_status = 'ABANDONED') AS INTEGER) AS abandoned_carts,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED') AS INTEGER) AS converted_carts,
       CAST(count(*) FILTER (WHERE cart_status = 'CONVERTED' AND converted_order_id IS NOT NULL) AS INTEGER) AS converted_carts_linked,
       CAST(count(*) FILTER (WHERE cart_status = 'EXPIRED') AS INTEGER) AS expired_carts,
       CAST(coalesce(sum(items), 0) AS BIGINT) AS items_in_carts,
       CAST(coalesce(sum(cart_value), 0) AS DECIMAL(18,2)) AS cart_value,
       CAST(coalesce(sum(cart_value) FILTER (WHERE cart_status = 'ABANDONED'), 0) AS DECIMAL(18,2)) AS abandoned_cart_value,
       CAST(coalesce(sum(cart_value) FILTER (WHERE cart_status = 'CONVERTED'), 0) AS DECIMAL(18,2)) AS converted_cart_value,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM per_cart
GROUP BY 1, 2, 3
