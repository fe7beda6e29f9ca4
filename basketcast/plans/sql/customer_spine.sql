-- Every distinct person.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
SELECT DISTINCT customer_unique_id FROM customers
