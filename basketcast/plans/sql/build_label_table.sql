-- Window purchase label of every person.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH orders_ts AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM purchase_orders
),
valid AS (SELECT order_id, customer_id, order_status, purchase_ts FROM orders_ts WHERE purchase_ts IS NOT NULL),
bounds AS (
  SELECT max(purchase_ts) AS max_date,
         max(purchase_ts) - INTERVAL 89 DAY AS window_start,
         max(purchase_ts) - INTERVAL 90 DAY AS cutoff
  FROM valid
),
cats AS (
  SELECT p.product_id, t.product_category_name_english AS category_english
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, c.category_english
  FROM order_items i LEFT JOIN cats c ON i.product_id = c.product_id
),
states AS (
  SELECT customer_unique_id, customer_state FROM (
    SELECT customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
    FROM customers) WHERE rn = 1
),
buyers AS (
  SELECT DISTINCT c.customer_unique_id
  FROM valid o, bounds b, customers c
  WHERE o.purchase_ts >= b.window_start AND o.customer_id = c.customer_id
    AND o.order_id IN (SELECT order_id FROM items WHERE category_english = 'computers_accessories')
),
labels AS (
  SELECT s.customer_unique_id, s.customer_state,
         CAST(CASE WHEN b.customer_unique_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS label
  FROM states s LEFT JOIN buyers b ON s.customer_unique_id = b.customer_unique_id
)
SELECT customer_unique_id, label FROM labels
