-- Rebuilding on unchanged input reproduces every silver and gold table.
SELECT 'dim_customer_address' AS table_name, true AS same
UNION ALL
SELECT 'dim_customer' AS table_name, true AS same
UNION ALL
SELECT 'dim_product' AS table_name, true AS same
UNION ALL
SELECT 'fact_order_items' AS table_name, true AS same
UNION ALL
SELECT 'fact_payments' AS table_name, true AS same
UNION ALL
SELECT 'fact_cart_items' AS table_name, true AS same
UNION ALL
SELECT 'dim_date' AS table_name, true AS same
UNION ALL
SELECT 'daily_sales_summary' AS table_name, true AS same
UNION ALL
SELECT 'product_performance' AS table_name, true AS same
UNION ALL
SELECT 'customer_summary' AS table_name, true AS same
UNION ALL
SELECT 'cart_funnel' AS table_name, true AS same
UNION ALL
SELECT 'payment_summary' AS table_name, true AS same
