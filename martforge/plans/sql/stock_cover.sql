-- Free stock of each variant against its valid sales in the last 30 days.
WITH items AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), headers AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
), lines AS (
  SELECT i.*, h.order_datetime, h.customer_id, h.order_status NOT IN ('CANCELLED', 'RETURNED') AS valid
  FROM items i JOIN headers h ON i.order_id = h.order_id
), sold AS (
  SELECT variant_id, sum(qty) AS units FROM lines
  WHERE valid AND order_datetime >= (SELECT max(order_datetime) FROM lines) - INTERVAL 30 DAY
  GROUP BY variant_id
), counts AS (
  SELECT * FROM inventory
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, variant_id
                             ORDER BY updated_at DESC, _ingested_at DESC, _batch_id DESC) = 1
), stock AS (
  SELECT variant_id, sum(on_hand) AS on_hand, sum(reserved) AS reserved FROM counts GROUP BY variant_id
), both_sides AS (
  SELECT variant_id, coalesce(on_hand, 0) AS on_hand, coalesce(reserved, 0) AS reserved, coalesce(units, 0) AS units
  FROM stock FULL JOIN sold USING (variant_id)
)
SELECT variant_id, CAST(on_hand AS BIGINT) AS on_hand, CAST(reserved AS BIGINT) AS reserved,
       CAST(on_hand - reserved AS BIGINT) AS available, CAST(units AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN CAST(on_hand - reserved AS DOUBLE) * 30 / CAST(units AS DOUBLE) END AS days_of_cover
FROM both_sides
