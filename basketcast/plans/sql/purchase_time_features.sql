-- Per person with history: when they last bought and the mean days between their orders.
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
)
SELECT customer_unique_id,
       CAST(isodow(max(purchase_ts)) AS INTEGER) AS last_weekday,
       CAST(hour(max(purchase_ts)) AS INTEGER) AS last_hour,
       CAST(month(max(purchase_ts)) AS INTEGER) AS last_month,
       CASE WHEN count(*) > 1 THEN (epoch(max(purchase_ts)) - epoch(min(purchase_ts))) / 86400.0 / (count(*) - 1) END AS mean_interval_days
FROM hist GROUP BY customer_unique_id
