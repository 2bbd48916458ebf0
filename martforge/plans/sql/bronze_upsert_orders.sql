-- Every order at its latest landed state; _source_system from its first landing.
WITH r AS (
  SELECT *, first_value(_source_system) OVER (PARTITION BY order_id ORDER BY _ingested_at, _batch_id) AS first_src
  FROM shop_orders
)
SELECT * EXCLUDE (first_src, _source_system, _batch_id), first_src AS _source_system, _batch_id
FROM r
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
