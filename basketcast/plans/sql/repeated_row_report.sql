-- Exact repeated rows and conflicting keys.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS extra_copies,
       CAST((SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_items)
             GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS key_conflicts
FROM order_items
UNION ALL
SELECT 'order_payments', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments)
        GROUP BY ALL HAVING count(*) > 1))
FROM order_payments
UNION ALL
SELECT 'order_reviews', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       (SELECT count(*) FROM (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews)
        GROUP BY ALL HAVING count(*) > 1))
FROM order_reviews
