-- Each person's state from the smallest account id.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH states AS (
  SELECT customer_unique_id, customer_state FROM (
    SELECT customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
    FROM customers) WHERE rn = 1
)
SELECT customer_unique_id, customer_state FROM states
