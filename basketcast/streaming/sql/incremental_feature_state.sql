-- Sums of orders, lines, payments and reviews per person and purchase day.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH orders_ts AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM purchase_orders
),
placed AS (
  SELECT o.order_id, c.customer_unique_id, o.purchase_ts, CAST(o.purchase_ts AS DATE) AS purchase_day
  FROM orders_ts o JOIN customers c ON o.customer_id = c.customer_id WHERE o.purchase_ts IS NOT NULL
),
target AS (
  SELECT p.product_id FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE t.product_category_name_english = 'computers_accessories'
),
spend AS (
  SELECT order_id, sum(price) AS price, sum(price) FILTER (product_id IN (SELECT product_id FROM target)) AS target_price
  FROM order_items GROUP BY order_id
),
by_order AS (
  SELECT o.customer_unique_id, o.purchase_day, count(*) AS orders, max(o.purchase_ts) AS last_purchase,
         sum(s.price) AS monetary, count(s.target_price) AS target_orders, sum(s.target_price) AS target_amount,
         max(o.purchase_ts) FILTER (s.target_price IS NOT NULL) AS last_target_purchase
  FROM placed o LEFT JOIN spend s ON o.order_id = s.order_id GROUP BY ALL
),
pay AS (
  SELECT o.customer_unique_id, o.purchase_day, count(*) AS payments, list_sort(list(DISTINCT p.payment_type)) AS types,
         sum(p.payment_installments) AS installments, max(p.payment_installments) AS most, sum(p.payment_value) AS value
  FROM placed o JOIN order_payments p ON o.order_id = p.order_id GROUP BY ALL
),
rev AS (
  SELECT o.customer_unique_id, o.purchase_day, count(*) AS reviews,
         list_sort(list(r.review_score) FILTER (r.review_score IS NOT NULL)) AS scores
  FROM placed o JOIN order_reviews r ON o.order_id = r.order_id GROUP BY ALL
)
SELECT b.customer_unique_id, b.purchase_day, CAST(b.orders AS BIGINT) AS orders, b.last_purchase,
       CAST(coalesce(b.monetary, 0) AS DOUBLE) AS monetary, CAST(b.target_orders AS BIGINT) AS target_orders,
       CAST(coalesce(b.target_amount, 0) AS DOUBLE) AS target_amount, b.last_target_purchase,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, coalesce(p.types, []) AS payment_types,
       CAST(coalesce(p.installments, 0) AS BIGINT) AS installments_sum, CAST(coalesce(p.most, 0) AS INTEGER) AS installments_max,
       CAST(coalesce(p.value, 0) AS DOUBLE) AS payment_value_sum,
       CAST(coalesce(r.reviews, 0) AS BIGINT) AS reviews, coalesce(r.scores, []) AS review_scores
FROM by_order b
LEFT JOIN pay p ON b.customer_unique_id = p.customer_unique_id AND b.purchase_day = p.purchase_day
LEFT JOIN rev r ON b.customer_unique_id = r.customer_unique_id AND b.purchase_day = r.purchase_day
