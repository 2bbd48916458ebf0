-- Longest landed text of each column with a declared length, and the rows that are longer.
WITH texts AS (
  SELECT 'attributes' AS table_name, 'attribute_name' AS column_name, 64 AS max_length, rtrim(attribute_name, ' ') AS v FROM attributes
  UNION ALL SELECT 'attribute_values' AS table_name, 'value_text' AS column_name, 64 AS max_length, rtrim(value_text, ' ') AS v FROM attribute_values
  UNION ALL SELECT 'brands' AS table_name, 'brand_name' AS column_name, 64 AS max_length, rtrim(brand_name, ' ') AS v FROM brands
  UNION ALL SELECT 'carts' AS table_name, 'channel' AS column_name, 20 AS max_length, rtrim(channel, ' ') AS v FROM carts
  UNION ALL SELECT 'carts' AS table_name, 'cart_status' AS column_name, 20 AS max_length, rtrim(cart_status, ' ') AS v FROM carts
  UNION ALL SELECT 'categories' AS table_name, 'category_name' AS column_name, 64 AS max_length, rtrim(category_name, ' ') AS v FROM categories
  UNION ALL SELECT 'customer_addresses' AS table_name, 'address_type' AS column_name, 10 AS max_length, rtrim(address_type, ' ') AS v FROM customer_addresses
  UNION ALL SELECT 'customer_addresses' AS table_name, 'line1' AS column_name, 255 AS max_length, rtrim(line1, ' ') AS v FROM customer_addresses
  UNION ALL SELECT 'customer_addresses' AS table_name, 'line2' AS column_name, 255 AS max_length, rtrim(line2, ' ') AS v FROM customer_addresses
  UNION ALL SELECT 'customer_addresses' AS table_name, 'pincode' AS column_name, 6 AS max_length, rtrim(pincode, ' ') AS v FROM customer_addresses
  UNION ALL SELECT 'customers' AS table_name, 'first_name' AS column_name, 64 AS max_length, rtrim(first_name, ' ') AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'last_name' AS column_name, 64 AS max_length, rtrim(last_name, ' ') AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, 255 AS max_length, rtrim(email, ' ') AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'phone' AS column_name, 16 AS max_length, rtrim(phone, ' ') AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'pan' AS column_name, 10 AS max_length, rtrim(pan, ' ') AS v FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'gstin' AS column_name, 15 AS max_length, rtrim(gstin, ' ') AS v FROM customers
  UNION ALL SELECT 'order_items' AS table_name, 'hsn_code' AS column_name, 8 AS max_length, rtrim(hsn_code, ' ') AS v FROM order_items
  UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, 20 AS max_length, rtrim(payment_method, ' ') AS v FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'payment_status' AS column_name, 20 AS max_length, rtrim(payment_status, ' ') AS v FROM payments
  UNION ALL SELECT 'payments' AS table_name, 'gateway_ref' AS column_name, 64 AS max_length, rtrim(gateway_ref, ' ') AS v FROM payments
  UNION ALL SELECT 'product_tax_profiles' AS table_name, 'hsn_code' AS column_name, 8 AS max_length, rtrim(hsn_code, ' ') AS v FROM product_tax_profiles
  UNION ALL SELECT 'product_variants' AS table_name, 'sku' AS column_name, 40 AS max_length, rtrim(sku, ' ') AS v FROM product_variants
  UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, 128 AS max_length, rtrim(product_name, ' ') AS v FROM products
  UNION ALL SELECT 'shop_orders' AS table_name, 'order_number' AS column_name, 32 AS max_length, rtrim(order_number, ' ') AS v FROM shop_orders
  UNION ALL SELECT 'shop_orders' AS table_name, 'channel' AS column_name, 20 AS max_length, rtrim(channel, ' ') AS v FROM shop_orders
  UNION ALL SELECT 'shop_orders' AS table_name, 'payment_method' AS column_name, 20 AS max_length, rtrim(payment_method, ' ') AS v FROM shop_orders
  UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 20 AS max_length, rtrim(order_status, ' ') AS v FROM shop_orders
)
SELECT table_name, column_name, max_length, CAST(coalesce(max(length(v)), 0) AS INTEGER) AS longest,
       count(*) FILTER (length(v) > max_length) AS violations, count(*) FILTER (length(v) > max_length) = 0 AS ok
FROM texts GROUP BY table_name, column_name, max_length
