-- History orders, spend and recency per person and category.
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
hist AS (
  SELECT o.order_id, o.purchase_ts, c.customer_unique_id
  FROM valid o JOIN customers c ON o.customer_id = c.customer_id, bounds b
  WHERE o.purchase_ts <= b.cutoff
)
SELECT h.customer_unique_id, oc.category_english, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(oc.amount) AS DOUBLE) AS amount,
       CAST((epoch_us(any_value(b.cutoff)) - epoch_us(max(h.purchase_ts))) // 86400000000 AS INTEGER) AS recency
FROM (SELECT order_id, category_english, sum(price) AS amount FROM items
      WHERE category_english IS NOT NULL GROUP BY order_id, category_english) oc
JOIN hist h ON oc.order_id = h.order_id, bounds b
GROUP BY h.customer_unique_id, oc.category_english
