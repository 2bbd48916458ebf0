-- Carts created per month, of any status, and the value of those abandoned.
WITH carts_now AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), items AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), per_cart AS (
  SELECT c.cart_id, c.created_at, c.cart_status, sum(i.qty * i.unit_price - i.discount_amount) AS cart_value
  FROM items i JOIN carts_now c ON i.cart_id = c.cart_id
  GROUP BY c.cart_id, c.created_at, c.cart_status
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS carts,
       CAST(coalesce(sum(cart_value) FILTER (WHERE cart_status = 'ABANDONED'), 0) AS DECIMAL(38,2)) AS abandoned_value
FROM per_cart
GROUP BY 1
ORDER BY 1
