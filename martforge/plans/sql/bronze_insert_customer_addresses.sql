-- Rows an insert-only id-cursor load stores when batches load in ingestion order:
-- a row is stored when its id exceeds the greatest id of every earlier batch (cursor starts at 0).
WITH b AS (
  SELECT _batch_id, _ingested_at, max(address_id) AS bmax FROM customer_addresses GROUP BY _batch_id, _ingested_at
), c AS (
  SELECT _batch_id,
         greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
  FROM b
)
SELECT DISTINCT t.* REPLACE (CASE WHEN t.is_default IS NULL THEN NULL ELSE t.is_default <> 0 END AS is_default)
FROM customer_addresses t JOIN c ON t._batch_id = c._batch_id
WHERE t.address_id > c.before
