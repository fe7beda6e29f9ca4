-- Purchases of each month's new persons in every later month.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH orders_ts AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM purchase_orders
),
valid AS (SELECT order_id, customer_id, purchase_ts FROM orders_ts WHERE purchase_ts IS NOT NULL),
spend AS (SELECT order_id, sum(price) AS value FROM order_items GROUP BY order_id),
purchases AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.purchase_ts) AS month, coalesce(s.value, 0) AS value
  FROM valid o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN spend s ON o.order_id = s.order_id
),
firsts AS (SELECT person, min(month) AS cohort FROM purchases GROUP BY person),
sizes AS (SELECT cohort, count(*) AS persons FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, persons, unnest(range(0, date_diff('month', cohort, (SELECT max(purchase_ts) FROM valid)) + 1)) AS since
  FROM sizes
),
cells AS (
  SELECT f.cohort, date_diff('month', f.cohort, p.month) AS since, count(DISTINCT p.person) AS active, count(*) AS orders, sum(p.value) AS spend
  FROM purchases p JOIN firsts f ON p.person = f.person
  GROUP BY ALL
)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(g.since AS INTEGER) AS months_since, g.persons,
       coalesce(c.active, 0) AS active, coalesce(c.active, 0) / g.persons AS retention,
       coalesce(c.orders, 0) AS orders, CAST(coalesce(c.spend, 0) AS DOUBLE) AS spend,
       CAST(sum(c.spend) OVER (PARTITION BY g.cohort ORDER BY g.since) AS DOUBLE) / g.persons AS spend_per_person
FROM grid g LEFT JOIN cells c ON g.cohort = c.cohort AND g.since = c.since
