-- Per person with history: ranks from 1 to 5 by recency, frequency and spend.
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
spend AS (SELECT order_id, sum(price) AS order_value FROM order_items GROUP BY order_id),
measured AS (
  SELECT h.customer_unique_id, (epoch_us(any_value(b.cutoff)) - epoch_us(max(h.purchase_ts))) // 86400000000 AS recency,
         count(*) AS frequency, coalesce(sum(s.order_value), 0) AS monetary
  FROM hist h LEFT JOIN spend s ON h.order_id = s.order_id, bounds b
  GROUP BY h.customer_unique_id
)
SELECT customer_unique_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_rank,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_rank,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_rank
FROM measured
