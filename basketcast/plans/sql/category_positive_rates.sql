-- Window buyers and positive rate per English category.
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
pairs AS (
  SELECT DISTINCT c.customer_unique_id, i.category_english
  FROM valid o JOIN items i ON o.order_id = i.order_id JOIN customers c ON o.customer_id = c.customer_id, bounds b
  WHERE o.purchase_ts >= b.window_start AND i.category_english IS NOT NULL
)
SELECT t.category_english, CAST(coalesce(n.buyers, 0) AS BIGINT) AS buyers,
       CAST((SELECT count(DISTINCT customer_unique_id) FROM customers) AS BIGINT) AS persons,
       CAST(coalesce(n.buyers, 0) AS DOUBLE) / (SELECT count(DISTINCT customer_unique_id) FROM customers) AS positive_rate
FROM (SELECT DISTINCT product_category_name_english AS category_english FROM category_translation) t
LEFT JOIN (SELECT category_english, count(*) AS buyers FROM pairs GROUP BY category_english) n
  ON t.category_english = n.category_english
