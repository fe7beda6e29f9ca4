-- Every product with its English category.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS category_english
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
