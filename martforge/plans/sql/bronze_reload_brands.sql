-- The brand snapshot with load lineage of the run.
SELECT brand_id, brand_name, TIMESTAMP '2026-03-01 00:00:00' AS _ingested_at,
       'mysql' AS _source_system, 'run-20260301T000000' AS _batch_id
FROM brands
