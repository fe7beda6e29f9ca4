-- Rows read per source table.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
