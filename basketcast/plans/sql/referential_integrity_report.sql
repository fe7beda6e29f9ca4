-- Rows whose reference finds no match.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT 'orders_unknown_account' AS check_name, CAST(count(*) AS BIGINT) AS rows_checked,
       CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR customer_id IS NULL) AS BIGINT) AS rows_failing
FROM purchase_orders
UNION ALL
SELECT 'items_unknown_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_items
UNION ALL
SELECT 'items_unknown_product', count(*), count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) OR product_id IS NULL) FROM order_items
UNION ALL
SELECT 'payments_unknown_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_payments
UNION ALL
SELECT 'reviews_unknown_order', count(*), count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL) OR order_id IS NULL) FROM order_reviews
