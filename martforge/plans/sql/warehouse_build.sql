-- Row counts of every table a whole warehouse run builds: each bronze, silver and gold
-- table as its own statement defines it.
SELECT 'bronze' AS layer, 'categories' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT * FROM categories
) x
UNION ALL
SELECT 'bronze' AS layer, 'brands' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT * FROM brands
) x
UNION ALL
SELECT 'bronze' AS layer, 'product_tax_profiles' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT * FROM product_tax_profiles
) x
UNION ALL
SELECT 'bronze' AS layer, 'orders' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH r AS (
      SELECT *, first_value(_source_system) OVER (PARTITION BY order_id ORDER BY _ingested_at, _batch_id) AS first_src
      FROM shop_orders
    )
    SELECT * EXCLUDE (first_src, _source_system, _batch_id), first_src AS _source_system, _batch_id
    FROM r
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
) x
UNION ALL
SELECT 'bronze' AS layer, 'payments' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH r AS (
      SELECT *, first_value(_source_system) OVER (PARTITION BY payment_id ORDER BY _ingested_at, _batch_id) AS first_src
      FROM payments
    )
    SELECT * EXCLUDE (first_src, _source_system, _batch_id), first_src AS _source_system, _batch_id
    FROM r
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
) x
UNION ALL
SELECT 'bronze' AS layer, 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (
      SELECT _batch_id, _ingested_at, max(order_item_id) AS bmax FROM order_items GROUP BY _batch_id, _ingested_at
    ), c AS (
      SELECT _batch_id,
             greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
      FROM b
    )
    SELECT DISTINCT t.*
    FROM order_items t JOIN c ON t._batch_id = c._batch_id
    WHERE t.order_item_id > c.before
) x
UNION ALL
SELECT 'bronze' AS layer, 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (
      SELECT _batch_id, _ingested_at, max(customer_id) AS bmax FROM customers GROUP BY _batch_id, _ingested_at
    ), c AS (
      SELECT _batch_id,
             greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
      FROM b
    )
    SELECT DISTINCT t.*
    FROM customers t JOIN c ON t._batch_id = c._batch_id
    WHERE t.customer_id > c.before
) x
UNION ALL
SELECT 'bronze' AS layer, 'customer_addresses' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
) x
UNION ALL
SELECT 'bronze' AS layer, 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (
      SELECT _batch_id, _ingested_at, max(product_id) AS bmax FROM products GROUP BY _batch_id, _ingested_at
    ), c AS (
      SELECT _batch_id,
             greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
      FROM b
    )
    SELECT DISTINCT t.* REPLACE (CASE WHEN t.is_active IS NULL THEN NULL ELSE t.is_active <> 0 END AS is_active)
    FROM products t JOIN c ON t._batch_id = c._batch_id
    WHERE t.product_id > c.before
) x
UNION ALL
SELECT 'bronze' AS layer, 'product_variants' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (
      SELECT _batch_id, _ingested_at, max(variant_id) AS bmax FROM product_variants GROUP BY _batch_id, _ingested_at
    ), c AS (
      SELECT _batch_id,
             greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
      FROM b
    )
    SELECT DISTINCT t.* REPLACE (CASE WHEN t.is_active IS NULL THEN NULL ELSE t.is_active <> 0 END AS is_active)
    FROM product_variants t JOIN c ON t._batch_id = c._batch_id
    WHERE t.variant_id > c.before
) x
UNION ALL
SELECT 'bronze' AS layer, 'carts' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH r AS (
      SELECT *, CAST(epoch_us(updated_at) AS HUGEINT) * 1000000000000 + cart_id AS pos FROM carts
    ), b AS (
      SELECT _batch_id, _ingested_at, max(pos) AS bmax FROM r GROUP BY _batch_id, _ingested_at
    ), c AS (
      SELECT _batch_id,
             greatest(coalesce(max(bmax) OVER (ORDER BY _ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before
      FROM b
    ), rd AS (
      SELECT r.* EXCLUDE (pos) FROM r JOIN c ON r._batch_id = c._batch_id WHERE r.pos > c.before
    ), m AS (
      SELECT *, first_value(_source_system) OVER (PARTITION BY cart_id ORDER BY _ingested_at, _batch_id) AS first_src
      FROM rd
    )
    SELECT * EXCLUDE (first_src, _source_system, _batch_id), first_src AS _source_system, _batch_id
    FROM m
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
) x
UNION ALL
SELECT 'bronze' AS layer, 'cart_items' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
) x
UNION ALL
SELECT 'bronze', 'attributes', count(*) FROM attributes
UNION ALL
SELECT 'bronze', 'attribute_values', count(*) FROM attribute_values
UNION ALL
SELECT 'bronze', 'variant_attribute_values', count(*) FROM variant_attribute_values
UNION ALL
SELECT 'bronze', 'inventory', count(*) FROM (SELECT DISTINCT warehouse_id, variant_id FROM inventory)
UNION ALL
SELECT 'silver', 'dim_variant_attribute', count(*)
FROM variant_attribute_values v JOIN attributes a ON v.attribute_id = a.attribute_id
JOIN attribute_values t ON v.attribute_value_id = t.attribute_value_id
UNION ALL
SELECT 'silver', 'dim_customer_address', CAST(count(*) AS BIGINT) FROM (
    WITH a AS (
      SELECT * FROM customer_addresses
      QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
    )
    SELECT address_id, customer_id, address_type, line1, line2, city_id, pincode,
           CASE WHEN is_default IS NULL THEN NULL ELSE is_default <> 0 END AS is_default,
           created_at, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM a
) x
UNION ALL
SELECT 'silver', 'dim_customer', CAST(count(*) AS BIGINT) FROM (
    WITH c AS (
      SELECT * FROM customers
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at, _batch_id) = 1
    ), a AS (
      SELECT * FROM customer_addresses
      QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
    ), d AS (
      SELECT * FROM a WHERE is_default IS NOT NULL AND is_default <> 0
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY address_id) = 1
    )
    SELECT c.customer_id, c.first_name, c.last_name, c.email, c.phone, c.pan, c.gstin, c.created_at,
           c.first_name || ' ' || c.last_name AS full_name,
           d.address_id AS default_address_id, d.line1 AS default_line1, d.line2 AS default_line2,
           d.city_id AS default_city_id, d.pincode AS default_pincode,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM c LEFT JOIN d ON c.customer_id = d.customer_id
) x
UNION ALL
SELECT 'silver', 'dim_product', CAST(count(*) AS BIGINT) FROM (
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
) x
UNION ALL
SELECT 'silver', 'fact_order_items', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    )
    SELECT i.order_item_id, i.order_id, h.order_number, h.order_datetime, h.order_status, h.channel,
           h.customer_id, i.variant_id, i.hsn_code, CAST(i.gst_rate AS DECIMAL(5,2)) AS gst_rate,
           i.qty, i.unit_price_taxable, i.line_taxable, i.discount_line, i.cgst_line, i.sgst_line,
           i.igst_line, i.gst_line_total, i.line_total,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM i JOIN h ON i.order_id = h.order_id
) x
UNION ALL
SELECT 'silver', 'fact_payments', CAST(count(*) AS BIGINT) FROM (
    WITH p AS (
      SELECT * FROM payments
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    )
    SELECT payment_id, order_id, payment_method, payment_status, amount, gateway_ref, paid_at,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM p
) x
UNION ALL
SELECT 'silver', 'fact_cart_items', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM cart_items
      QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), c AS (
      SELECT * FROM carts
      QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    )
    SELECT i.cart_item_id, i.cart_id, c.customer_id, c.cart_status, c.channel,
           c.created_at AS cart_created_at, c.updated_at AS cart_updated_at, c.abandoned_at,
           c.converted_order_id, i.variant_id, i.qty, i.unit_price, i.discount_amount, i.added_at,
           i.updated_at, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM i JOIN c ON i.cart_id = c.cart_id
) x
UNION ALL
SELECT 'gold', 'dim_date', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), f AS (
      SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
             CAST(h.order_datetime AS DATE) AS order_date,
             h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
      FROM i JOIN h ON i.order_id = h.order_id
    ), ci AS (
      SELECT * FROM cart_items
      QUALIFY row_number() OVER (PARTITION BY cart_item_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), c AS (
      SELECT * FROM carts
      QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), cl AS (
      SELECT * FROM c WHERE cart_id IN (SELECT cart_id FROM ci)
    ), p AS (
      SELECT * FROM payments
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), t AS (
      SELECT order_datetime AS ts FROM f
      UNION ALL SELECT created_at FROM cl
      UNION ALL SELECT updated_at FROM cl
      UNION ALL SELECT abandoned_at FROM cl
      UNION ALL SELECT paid_at FROM p
    ), b AS (
      SELECT make_date(year(min(ts)), 1, 1) AS lo, make_date(year(max(ts)), 12, 31) AS hi FROM t
    ), days AS (
      SELECT CAST(d AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
    )
    SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
           full_date,
           CAST(year(full_date) AS SMALLINT) AS year,
           CAST(quarter(full_date) AS SMALLINT) AS quarter,
           CAST(month(full_date) AS SMALLINT) AS month,
           monthname(full_date) AS month_name,
           strftime(full_date, '%Y-%m') AS year_month,
           CAST(weekofyear(full_date) AS SMALLINT) AS week_of_year,
           CAST(day(full_date) AS SMALLINT) AS day_of_month,
           CAST(isodow(full_date) AS SMALLINT) AS day_of_week,
           dayname(full_date) AS day_name,
           isodow(full_date) >= 6 AS is_weekend,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM days
) x
UNION ALL
SELECT 'gold', 'daily_sales_summary', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), f AS (
      SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
             CAST(h.order_datetime AS DATE) AS order_date,
             h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
      FROM i JOIN h ON i.order_id = h.order_id
    )
    SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
           order_date, channel,
           CAST(count(DISTINCT order_id) FILTER (WHERE is_valid) AS INTEGER) AS total_orders,
           CAST(coalesce(sum(qty) FILTER (WHERE is_valid), 0) AS BIGINT) AS total_items_sold,
           CAST(coalesce(sum(line_taxable) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS gross_revenue,
           CAST(coalesce(sum(discount_line) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_discount,
           CAST(coalesce(sum(gst_line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_tax,
           CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS net_revenue,
           CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS INTEGER) AS cancelled_orders,
           CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'CANCELLED'), 0) AS DECIMAL(16,2)) AS cancelled_revenue,
           CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS INTEGER) AS returned_orders,
           CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'RETURNED'), 0) AS DECIMAL(16,2)) AS returned_revenue,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM f
    GROUP BY order_date, channel
) x
UNION ALL
SELECT 'gold', 'product_performance', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), f AS (
      SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
             CAST(h.order_datetime AS DATE) AS order_date,
             h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
      FROM i JOIN h ON i.order_id = h.order_id
    ), v AS (
      SELECT * FROM product_variants
      QUALIFY row_number() OVER (PARTITION BY variant_id ORDER BY _ingested_at, _batch_id) = 1
    ), p AS (
      SELECT * FROM products
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at, _batch_id) = 1
    ), dim AS (
      SELECT v.variant_id, v.product_id, p.product_name, c.category_name, b.brand_name
      FROM v JOIN p ON v.product_id = p.product_id
      LEFT JOIN categories c ON p.category_id = c.category_id
      LEFT JOIN brands b ON p.brand_id = b.brand_id
    ), agg AS (
      SELECT order_date, variant_id,
           CAST(count(DISTINCT order_id) FILTER (WHERE is_valid) AS INTEGER) AS total_orders,
           CAST(coalesce(sum(qty) FILTER (WHERE is_valid), 0) AS BIGINT) AS units_sold,
           CAST(coalesce(sum(line_taxable) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS gross_revenue,
           CAST(coalesce(sum(discount_line) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_discount,
           CAST(coalesce(sum(gst_line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS total_tax,
           CAST(coalesce(sum(line_total) FILTER (WHERE is_valid), 0) AS DECIMAL(16,2)) AS net_revenue,
           CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS INTEGER) AS cancelled_orders,
           CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'CANCELLED'), 0) AS DECIMAL(16,2)) AS cancelled_revenue,
           CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS INTEGER) AS returned_orders,
           CAST(coalesce(sum(line_total) FILTER (WHERE order_status = 'RETURNED'), 0) AS DECIMAL(16,2)) AS returned_revenue
      FROM f GROUP BY order_date, variant_id
    )
    SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
           agg.order_date, agg.variant_id, dim.product_id, dim.product_name, dim.category_name,
           dim.brand_name, agg.units_sold, agg.total_orders, agg.gross_revenue, agg.total_discount,
           agg.total_tax, agg.net_revenue, agg.cancelled_orders, agg.cancelled_revenue,
           agg.returned_orders, agg.returned_revenue, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM agg LEFT JOIN dim ON agg.variant_id = dim.variant_id
) x
UNION ALL
SELECT 'gold', 'customer_summary', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), f AS (
      SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
             CAST(h.order_datetime AS DATE) AS order_date,
             h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
      FROM i JOIN h ON i.order_id = h.order_id
    ), c AS (
      SELECT * FROM customers
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at, _batch_id) = 1
    ), agg AS (
      SELECT customer_id,
             count(DISTINCT order_id) FILTER (WHERE is_valid) AS total_orders,
             sum(qty) FILTER (WHERE is_valid) AS total_items,
             sum(line_total) FILTER (WHERE is_valid) AS net_revenue,
             min(order_date) FILTER (WHERE is_valid) AS first_order_date,
             max(order_date) FILTER (WHERE is_valid) AS last_order_date,
             count(DISTINCT order_id) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
             sum(line_total) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_revenue,
             count(DISTINCT order_id) FILTER (WHERE order_status = 'RETURNED') AS returned_orders,
             sum(line_total) FILTER (WHERE order_status = 'RETURNED') AS returned_revenue
      FROM f WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
           CAST(coalesce(agg.total_orders, 0) AS INTEGER) AS total_orders,
           CAST(coalesce(agg.total_items, 0) AS BIGINT) AS total_items,
           CAST(coalesce(agg.net_revenue, 0) AS DECIMAL(16,2)) AS net_revenue,
           agg.first_order_date, agg.last_order_date,
           CAST(coalesce(agg.cancelled_orders, 0) AS INTEGER) AS cancelled_orders,
           CAST(coalesce(agg.cancelled_revenue, 0) AS DECIMAL(16,2)) AS cancelled_revenue,
           CAST(coalesce(agg.returned_orders, 0) AS INTEGER) AS returned_orders,
           CAST(coalesce(agg.returned_revenue, 0) AS DECIMAL(16,2)) AS returned_revenue,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM c LEFT JOIN agg ON c.customer_id = agg.customer_id
) x
UNION ALL
SELECT 'gold', 'cart_funnel', CAST(count(*) AS BIGINT) FROM (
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
) x
UNION ALL
SELECT 'gold', 'payment_summary', CAST(count(*) AS BIGINT) FROM (
    WITH i AS (
      SELECT * FROM order_items
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
    ), h AS (
      SELECT * FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    ), f AS (
      SELECT i.*, h.order_datetime, h.order_status, h.channel, h.customer_id,
             CAST(h.order_datetime AS DATE) AS order_date,
             h.order_status NOT IN ('CANCELLED', 'RETURNED') AS is_valid
      FROM i JOIN h ON i.order_id = h.order_id
    ), o AS (
      SELECT DISTINCT order_id, order_date, channel FROM f
    ), p AS (
      SELECT * FROM payments
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    )
    SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
           o.order_date, o.channel, p.payment_method,
           CAST(count(*) AS INTEGER) AS total_payments,
           CAST(count(*) FILTER (WHERE payment_status = 'SUCCESS') AS INTEGER) AS success_payments,
           CAST(count(*) FILTER (WHERE payment_status = 'FAILED') AS INTEGER) AS failed_payments,
           CAST(count(*) FILTER (WHERE payment_status = 'PENDING') AS INTEGER) AS pending_payments,
           CAST(count(*) FILTER (WHERE payment_status = 'REFUNDED') AS INTEGER) AS refunded_payments,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'SUCCESS'), 0) AS DECIMAL(18,2)) AS success_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'FAILED'), 0) AS DECIMAL(18,2)) AS failed_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'PENDING'), 0) AS DECIMAL(18,2)) AS pending_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE payment_status = 'REFUNDED'), 0) AS DECIMAL(18,2)) AS refunded_amount,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM p JOIN o ON p.order_id = o.order_id
    GROUP BY 1, 2, 3, 4
) x
