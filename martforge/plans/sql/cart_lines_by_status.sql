-- Cart lines, units and line value per current cart status.
WITH carts_now AS (
  SELECT * FROM carts
  QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), items AS (
  SELECT * FROM cart_items
  QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT c.cart_status,
       CAST(count(*) AS BIGINT) AS cart_lines,
       CAST(sum(i.qty) AS BIGINT) AS units,
       CAST(sum(i.qty * i.unit_price - i.discount_amount) AS DECIMAL(35,2)) AS value
FROM items i JOIN carts_now c ON i.cart_id = c.cart_id
GROUP BY c.cart_status
ORDER BY c.cart_status
