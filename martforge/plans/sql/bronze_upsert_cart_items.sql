-- Rows a (updated_at, id)-cursor upsert holds when batches load in ingestion order.
-- Positions are encoded as epoch microseconds * 10^12 + id for lexicographic comparison.
WITH r AS (
  SELECT *, CAST(epoch_us(updated_at) AS HUGEINT) * 1000000000000 + cart_item_id AS pos FROM cart_items
), b AS (
  SELECT _batch_id, _ingested_at, max(pos) AS bmax FROM r GROUP BY _batch_id, _ingested_at
), c AS (
  SELECT _batch_id,
         greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
  FROM b
), rd AS (
  SELECT r.* EXCLUDE (pos) FROM r JOIN c ON r._batch_id = c._batch_id WHERE r.pos > c.before
), m AS (
  SELECT *, first_value(_source_system) OVER (PARTITION BY cart_item_id ORDER BY _ingested_at, _batch_id) AS first_src
  FROM rd
)
SELECT * EXCLUDE (first_src, _source_system, _batch_id), first_src AS _source_system, _batch_id
FROM m
QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
