-- The category snapshot with load lineage of the run.
SELECT category_id, category_name, TIMESTAMP '2026-03-01 00:00:00' AS _ingested_at,
       'mysql' AS _source_system, 'run-20260301T000000' AS _batch_id
FROM categories
