-- Review scores of every person, missing ones filled.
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
rev AS (
  SELECT h.customer_unique_id,
         CAST(avg(r.review_score) AS DOUBLE) AS review_score_mean,
         CAST(quantile_cont(r.review_score, 0.5) AS DOUBLE) AS review_score_median,
         CAST(min(r.review_score) AS DOUBLE) AS review_score_min,
         CAST(count(*) AS BIGINT) AS review_count
  FROM order_reviews r JOIN hist h ON r.order_id = h.order_id
  GROUP BY h.customer_unique_id
),
fill AS (SELECT CAST(coalesce(quantile_cont(review_score_mean, 0.5), 3.0) AS DOUBLE) AS fill_value FROM rev)
SELECT s.customer_unique_id,
       coalesce(r.review_score_mean, f.fill_value) AS review_score_mean,
       coalesce(r.review_score_median, f.fill_value) AS review_score_median,
       coalesce(r.review_score_min, f.fill_value) AS review_score_min,
       CAST(coalesce(r.review_count, 0) AS BIGINT) AS review_count
FROM states s LEFT JOIN rev r ON s.customer_unique_id = r.customer_unique_id, fill f
