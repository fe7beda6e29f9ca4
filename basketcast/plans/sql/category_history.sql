-- Per person: target_purchase_count, target_purchase_amount, target_recency.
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
),
states AS (
  SELECT customer_unique_id, customer_state FROM (
    SELECT customer_unique_id, customer_state,
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) AS rn
    FROM customers) WHERE rn = 1
),
rollup AS (
  SELECT order_id, sum(price) AS order_value,
         sum(CASE WHEN category_english = 'computers_accessories' THEN price END) AS target_value,
         max(CASE WHEN category_english = 'computers_accessories' THEN 1 END) AS has_target
  FROM items GROUP BY order_id
),
rfm AS (
  SELECT h.customer_unique_id, max(h.purchase_ts) AS last_ts, count(*) AS frequency,
         sum(r.order_value) AS monetary, count(r.has_target) AS target_count,
         sum(r.target_value) AS target_amount,
         max(CASE WHEN r.has_target = 1 THEN h.purchase_ts END) AS last_target_ts
  FROM hist h LEFT JOIN rollup r ON h.order_id = r.order_id
  GROUP BY h.customer_unique_id
),
rfm_all AS (
  SELECT s.customer_unique_id,
         coalesce(CAST((epoch_us(b.cutoff) - epoch_us(r.last_ts)) // 86400000000 AS INTEGER), 9999) AS recency,
         CAST(coalesce(r.frequency, 0) AS BIGINT) AS frequency,
         CAST(coalesce(r.monetary, 0) AS DOUBLE) AS monetary,
         CAST(coalesce(r.target_count, 0) AS BIGINT) AS target_purchase_count,
         CAST(coalesce(r.target_amount, 0) AS DOUBLE) AS target_purchase_amount,
         coalesce(CAST((epoch_us(b.cutoff) - epoch_us(r.last_target_ts)) // 86400000000 AS INTEGER), 9999) AS target_recency
  FROM states s LEFT JOIN rfm r ON s.customer_unique_id = r.customer_unique_id, bounds b
)
SELECT customer_unique_id, target_purchase_count, target_purchase_amount, target_recency FROM rfm_all
