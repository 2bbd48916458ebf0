-- Key, uniqueness and not-null violations of every built silver and gold table.
WITH t_dim_customer_address AS (
    WITH a AS (
      SELECT * FROM customer_addresses
      QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _ingested_at, _batch_id) = 1
    )
    SELECT address_id, customer_id, address_type, line1, line2, city_id, pincode,
           CASE WHEN is_default IS NULL THEN NULL ELSE is_default <> 0 END AS is_default,
           created_at, TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM a
),
t_dim_customer AS (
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
),
t_dim_product AS (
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
),
t_fact_order_items AS (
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
),
t_fact_payments AS (
    WITH p AS (
      SELECT * FROM payments
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
    )
    SELECT payment_id, order_id, payment_method, payment_status, amount, gateway_ref, paid_at,
           TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
    FROM p
),
t_fact_cart_items AS (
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
),
t_dim_date AS (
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
),
t_daily_sales_summary AS (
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
),
t_product_performance AS (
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
),
t_customer_summary AS (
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
),
t_cart_funnel AS (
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
),
t_payment_summary AS (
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
),
v AS (
SELECT 'dim_customer_address' AS table_name, 'primary_key' AS rule, 'address_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT address_id FROM t_dim_customer_address WHERE NOT (address_id IS NULL) GROUP BY address_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_dim_customer_address WHERE address_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customer_address', 'not_null', 'address_id', CAST((SELECT count(*) FROM t_dim_customer_address WHERE address_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_customer_address', 'not_null', 'customer_id', CAST((SELECT count(*) FROM t_dim_customer_address WHERE customer_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_customer_address', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_dim_customer_address WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_customer' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM t_dim_customer WHERE NOT (customer_id IS NULL) GROUP BY customer_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_dim_customer WHERE customer_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_customer', 'not_null', 'customer_id', CAST((SELECT count(*) FROM t_dim_customer WHERE customer_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_customer', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_dim_customer WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_product' AS table_name, 'primary_key' AS rule, 'variant_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT variant_id FROM t_dim_product WHERE NOT (variant_id IS NULL) GROUP BY variant_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_dim_product WHERE variant_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_product', 'not_null', 'variant_id', CAST((SELECT count(*) FROM t_dim_product WHERE variant_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_product', 'not_null', 'product_id', CAST((SELECT count(*) FROM t_dim_product WHERE product_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_product', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_dim_product WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_order_items' AS table_name, 'primary_key' AS rule, 'order_item_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT order_item_id FROM t_fact_order_items WHERE NOT (order_item_id IS NULL) GROUP BY order_item_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_fact_order_items WHERE order_item_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_order_items', 'not_null', 'order_item_id', CAST((SELECT count(*) FROM t_fact_order_items WHERE order_item_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_order_items', 'not_null', 'order_id', CAST((SELECT count(*) FROM t_fact_order_items WHERE order_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_order_items', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_fact_order_items WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments' AS table_name, 'primary_key' AS rule, 'payment_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT payment_id FROM t_fact_payments WHERE NOT (payment_id IS NULL) GROUP BY payment_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_fact_payments WHERE payment_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments', 'not_null', 'payment_id', CAST((SELECT count(*) FROM t_fact_payments WHERE payment_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'order_id', CAST((SELECT count(*) FROM t_fact_payments WHERE order_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_fact_payments WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_cart_items' AS table_name, 'primary_key' AS rule, 'cart_item_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT cart_item_id FROM t_fact_cart_items WHERE NOT (cart_item_id IS NULL) GROUP BY cart_item_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_fact_cart_items WHERE cart_item_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_cart_items', 'not_null', 'cart_item_id', CAST((SELECT count(*) FROM t_fact_cart_items WHERE cart_item_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_cart_items', 'not_null', 'cart_id', CAST((SELECT count(*) FROM t_fact_cart_items WHERE cart_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_cart_items', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_fact_cart_items WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date' AS table_name, 'primary_key' AS rule, 'date_key' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key FROM t_dim_date WHERE NOT (date_key IS NULL) GROUP BY date_key HAVING count(*) > 1))
          + (SELECT count(*) FROM t_dim_date WHERE date_key IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'unique' AS rule, 'full_date' AS column_name,
       CAST((SELECT count(*) FROM (SELECT full_date FROM t_dim_date WHERE NOT (full_date IS NULL) GROUP BY full_date HAVING count(*) > 1))
          + (SELECT count(*) FROM t_dim_date WHERE full_date IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date', 'not_null', 'date_key', CAST((SELECT count(*) FROM t_dim_date WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'full_date', CAST((SELECT count(*) FROM t_dim_date WHERE full_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'year', CAST((SELECT count(*) FROM t_dim_date WHERE year IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'quarter', CAST((SELECT count(*) FROM t_dim_date WHERE quarter IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'month', CAST((SELECT count(*) FROM t_dim_date WHERE month IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'month_name', CAST((SELECT count(*) FROM t_dim_date WHERE month_name IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'year_month', CAST((SELECT count(*) FROM t_dim_date WHERE year_month IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'week_of_year', CAST((SELECT count(*) FROM t_dim_date WHERE week_of_year IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_of_month', CAST((SELECT count(*) FROM t_dim_date WHERE day_of_month IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_of_week', CAST((SELECT count(*) FROM t_dim_date WHERE day_of_week IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'day_name', CAST((SELECT count(*) FROM t_dim_date WHERE day_name IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'is_weekend', CAST((SELECT count(*) FROM t_dim_date WHERE is_weekend IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_dim_date WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary' AS table_name, 'primary_key' AS rule, 'date_key,channel' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key, channel FROM t_daily_sales_summary WHERE NOT (date_key IS NULL OR channel IS NULL) GROUP BY date_key, channel HAVING count(*) > 1))
          + (SELECT count(*) FROM t_daily_sales_summary WHERE date_key IS NULL OR channel IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'date_key', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'order_date', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE order_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'channel', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE channel IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'total_orders', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE total_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'net_revenue', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE net_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'total_items_sold', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE total_items_sold IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'gross_revenue', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE gross_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'total_discount', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE total_discount IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'total_tax', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE total_tax IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'cancelled_orders', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE cancelled_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'cancelled_revenue', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE cancelled_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'returned_orders', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE returned_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', 'returned_revenue', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE returned_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'daily_sales_summary', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_daily_sales_summary WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance' AS table_name, 'primary_key' AS rule, 'date_key,variant_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key, variant_id FROM t_product_performance WHERE NOT (date_key IS NULL OR variant_id IS NULL) GROUP BY date_key, variant_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_product_performance WHERE date_key IS NULL OR variant_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'product_performance', 'not_null', 'date_key', CAST((SELECT count(*) FROM t_product_performance WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'order_date', CAST((SELECT count(*) FROM t_product_performance WHERE order_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'variant_id', CAST((SELECT count(*) FROM t_product_performance WHERE variant_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'units_sold', CAST((SELECT count(*) FROM t_product_performance WHERE units_sold IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'net_revenue', CAST((SELECT count(*) FROM t_product_performance WHERE net_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'total_orders', CAST((SELECT count(*) FROM t_product_performance WHERE total_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'gross_revenue', CAST((SELECT count(*) FROM t_product_performance WHERE gross_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'total_discount', CAST((SELECT count(*) FROM t_product_performance WHERE total_discount IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'total_tax', CAST((SELECT count(*) FROM t_product_performance WHERE total_tax IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'cancelled_orders', CAST((SELECT count(*) FROM t_product_performance WHERE cancelled_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'cancelled_revenue', CAST((SELECT count(*) FROM t_product_performance WHERE cancelled_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'returned_orders', CAST((SELECT count(*) FROM t_product_performance WHERE returned_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', 'returned_revenue', CAST((SELECT count(*) FROM t_product_performance WHERE returned_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'product_performance', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_product_performance WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
       CAST((SELECT count(*) FROM (SELECT customer_id FROM t_customer_summary WHERE NOT (customer_id IS NULL) GROUP BY customer_id HAVING count(*) > 1))
          + (SELECT count(*) FROM t_customer_summary WHERE customer_id IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'customer_summary', 'not_null', 'customer_id', CAST((SELECT count(*) FROM t_customer_summary WHERE customer_id IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'total_orders', CAST((SELECT count(*) FROM t_customer_summary WHERE total_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'net_revenue', CAST((SELECT count(*) FROM t_customer_summary WHERE net_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'total_items', CAST((SELECT count(*) FROM t_customer_summary WHERE total_items IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'cancelled_orders', CAST((SELECT count(*) FROM t_customer_summary WHERE cancelled_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'cancelled_revenue', CAST((SELECT count(*) FROM t_customer_summary WHERE cancelled_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'returned_orders', CAST((SELECT count(*) FROM t_customer_summary WHERE returned_orders IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', 'returned_revenue', CAST((SELECT count(*) FROM t_customer_summary WHERE returned_revenue IS NULL) AS BIGINT)
UNION ALL
SELECT 'customer_summary', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_customer_summary WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel' AS table_name, 'primary_key' AS rule, 'date_key,channel' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key, channel FROM t_cart_funnel WHERE NOT (date_key IS NULL OR channel IS NULL) GROUP BY date_key, channel HAVING count(*) > 1))
          + (SELECT count(*) FROM t_cart_funnel WHERE date_key IS NULL OR channel IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'cart_funnel', 'not_null', 'date_key', CAST((SELECT count(*) FROM t_cart_funnel WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'cart_date', CAST((SELECT count(*) FROM t_cart_funnel WHERE cart_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'channel', CAST((SELECT count(*) FROM t_cart_funnel WHERE channel IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'total_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE total_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'cart_value', CAST((SELECT count(*) FROM t_cart_funnel WHERE cart_value IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'active_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE active_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'abandoned_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE abandoned_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'converted_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE converted_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'converted_carts_linked', CAST((SELECT count(*) FROM t_cart_funnel WHERE converted_carts_linked IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'expired_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE expired_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'items_in_carts', CAST((SELECT count(*) FROM t_cart_funnel WHERE items_in_carts IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'abandoned_cart_value', CAST((SELECT count(*) FROM t_cart_funnel WHERE abandoned_cart_value IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', 'converted_cart_value', CAST((SELECT count(*) FROM t_cart_funnel WHERE converted_cart_value IS NULL) AS BIGINT)
UNION ALL
SELECT 'cart_funnel', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_cart_funnel WHERE _loaded_at IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary' AS table_name, 'primary_key' AS rule, 'date_key,channel,payment_method' AS column_name,
       CAST((SELECT count(*) FROM (SELECT date_key, channel, payment_method FROM t_payment_summary WHERE NOT (date_key IS NULL OR channel IS NULL OR payment_method IS NULL) GROUP BY date_key, channel, payment_method HAVING count(*) > 1))
          + (SELECT count(*) FROM t_payment_summary WHERE date_key IS NULL OR channel IS NULL OR payment_method IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'payment_summary', 'not_null', 'date_key', CAST((SELECT count(*) FROM t_payment_summary WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'order_date', CAST((SELECT count(*) FROM t_payment_summary WHERE order_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'channel', CAST((SELECT count(*) FROM t_payment_summary WHERE channel IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'payment_method', CAST((SELECT count(*) FROM t_payment_summary WHERE payment_method IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'total_payments', CAST((SELECT count(*) FROM t_payment_summary WHERE total_payments IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'total_amount', CAST((SELECT count(*) FROM t_payment_summary WHERE total_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'success_payments', CAST((SELECT count(*) FROM t_payment_summary WHERE success_payments IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'failed_payments', CAST((SELECT count(*) FROM t_payment_summary WHERE failed_payments IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'pending_payments', CAST((SELECT count(*) FROM t_payment_summary WHERE pending_payments IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'refunded_payments', CAST((SELECT count(*) FROM t_payment_summary WHERE refunded_payments IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'success_amount', CAST((SELECT count(*) FROM t_payment_summary WHERE success_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'failed_amount', CAST((SELECT count(*) FROM t_payment_summary WHERE failed_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'pending_amount', CAST((SELECT count(*) FROM t_payment_summary WHERE pending_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', 'refunded_amount', CAST((SELECT count(*) FROM t_payment_summary WHERE refunded_amount IS NULL) AS BIGINT)
UNION ALL
SELECT 'payment_summary', 'not_null', '_loaded_at', CAST((SELECT count(*) FROM t_payment_summary WHERE _loaded_at IS NULL) AS BIGINT)
)
SELECT table_name, rule, column_name, violations, violations = 0 AS ok FROM v
ORDER BY table_name, rule, column_name
