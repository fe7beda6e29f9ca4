-- Payment features per person.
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
pay AS (
  SELECT h.customer_unique_id, count(DISTINCT p.payment_type) AS types,
         avg(p.payment_installments) AS inst_mean, max(p.payment_installments) AS inst_max,
         sum(p.payment_value) AS value_sum, count(*) AS n
  FROM order_payments p JOIN hist h ON p.order_id = h.order_id
  GROUP BY h.customer_unique_id
)
SELECT s.customer_unique_id,
       CAST(coalesce(p.types, 0) AS BIGINT) AS payment_types_count,
       CAST(coalesce(p.inst_mean, 0) AS DOUBLE) AS payment_installments_mean,
       CAST(coalesce(p.inst_max, 0) AS INTEGER) AS payment_installments_max,
       CAST(coalesce(p.value_sum, 0) AS DOUBLE) AS payment_value_sum,
       coalesce(CAST(p.value_sum AS DOUBLE) / p.n, 0.0) AS payment_value_mean
FROM states s LEFT JOIN pay p ON s.customer_unique_id = p.customer_unique_id
