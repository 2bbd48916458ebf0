-- Product dimension at variant grain with names and the tax profile in force on 2026-03-01.
WITH v AS (
  SELECT * FROM product_variants
  QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
), p AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at, _batch_id) = 1
), t AS (
  SELECT * FROM product_tax_profiles
  WHERE effective_from <= DATE '2026-03-01' AND (effective_to IS NULL OR effective_to > DATE '2026-03-01')
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_from DESC, hsn_code, gst_rate) = 1
)
SELECT v.variant_id, v.product_id, p.product_name, p.description,
       CAST(p.category_id AS BIGINT) AS category_id, c.category_name,
       CAST(p.brand_id AS BIGINT) AS brand_id, b.brand_name,
       t.hsn_code, CAST(t.gst_rate AS DECIMAL(5,2)) AS gst_rate,
       v.sku, v.mrp, v.selling_price,
       CASE WHEN p.is_active IS NULL THEN NULL ELSE p.is_active <> 0 END AS product_is_active,
       CASE WHEN v.is_active IS NULL THEN NULL ELSE v.is_active <> 0 END AS variant_is_active,
       p.created_at AS product_created_at, v.created_at AS variant_created_at,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM v
JOIN p ON v.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN brands b ON p.brand_id = b.brand_id
LEFT JOIN t ON v.product_id = t.product_id
