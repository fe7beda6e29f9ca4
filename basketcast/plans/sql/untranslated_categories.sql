-- Source categories without an English name.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT p.product_category_name, CAST(count(DISTINCT p.product_id) AS BIGINT) AS products,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS order_lines
FROM products p
LEFT JOIN (SELECT product_id, count(*) AS n FROM order_items GROUP BY product_id) l ON p.product_id = l.product_id
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY p.product_category_name
