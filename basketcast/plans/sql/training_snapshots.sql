-- Labelled training rows with main features at every past 90-day cutoff, each computed on its own.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH orders_ts AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM purchase_orders
),
cutoffs AS (
  SELECT max(purchase_ts) - to_days(CAST(90 * k AS INTEGER)) AS cutoff
  FROM orders_ts, range(1, 200) r(k) GROUP BY k
),
target AS (
  SELECT p.product_id FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE t.product_category_name_english = 'computers_accessories'
),
spend AS (
  SELECT order_id, sum(price) AS price, bool_or(product_id IN (SELECT product_id FROM target)) AS has_target
  FROM order_items GROUP BY order_id
),
pay AS (SELECT order_id, sum(payment_value) AS value FROM order_payments GROUP BY order_id),
rev AS (SELECT order_id, count(*) AS reviews FROM order_reviews GROUP BY order_id),
placed AS (
  SELECT c.customer_unique_id, o.purchase_ts, s.price, coalesce(s.has_target, false) AS has_target, p.value, r.reviews
  FROM orders_ts o JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN spend s ON o.order_id = s.order_id LEFT JOIN pay p ON o.order_id = p.order_id LEFT JOIN rev r ON o.order_id = r.order_id
  WHERE o.purchase_ts IS NOT NULL
),
hist AS (
  SELECT k.cutoff, o.customer_unique_id, max(o.purchase_ts) AS last_purchase, count(*) AS frequency, sum(o.price) AS monetary,
         count(*) FILTER (o.has_target) AS target_purchase_count, sum(o.value) AS value, sum(o.reviews) AS reviews
  FROM cutoffs k JOIN placed o ON o.purchase_ts <= k.cutoff GROUP BY ALL
),
buyers AS (
  SELECT DISTINCT k.cutoff, o.customer_unique_id
  FROM cutoffs k JOIN placed o ON o.has_target AND o.purchase_ts BETWEEN k.cutoff + INTERVAL 1 DAY AND k.cutoff + INTERVAL 90 DAY
)
SELECT h.cutoff, h.customer_unique_id, CAST(b.cutoff IS NOT NULL AS INTEGER) AS label,
       CAST(floor(epoch(h.cutoff - h.last_purchase) / 86400) AS INTEGER) AS recency,
       CAST(h.frequency AS BIGINT) AS frequency, CAST(coalesce(h.monetary, 0) AS DOUBLE) AS monetary,
       CAST(h.target_purchase_count AS BIGINT) AS target_purchase_count,
       CAST(coalesce(h.value, 0) AS DOUBLE) AS payment_value_sum, CAST(coalesce(h.reviews, 0) AS BIGINT) AS review_count
FROM hist h LEFT JOIN buyers b ON h.cutoff = b.cutoff AND h.customer_unique_id = b.customer_unique_id
