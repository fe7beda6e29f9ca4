-- What the other persons of each person's area bought up to the cutoff.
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
hist AS (
  SELECT o.order_id, c.customer_unique_id AS person
  FROM valid o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.purchase_ts <= (SELECT max(purchase_ts) - INTERVAL 90 DAY FROM valid)
),
target AS (
  SELECT DISTINCT i.order_id
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE t.product_category_name_english = 'computers_accessories'
),
totals AS (
  SELECT h.person, sum(coalesce(s.value, 0)) AS spent, max(CASE WHEN t.order_id IS NULL THEN 0 ELSE 1 END) AS buyer
  FROM hist h LEFT JOIN spend s ON h.order_id = s.order_id LEFT JOIN target t ON h.order_id = t.order_id
  GROUP BY h.person
),
areas AS (
  SELECT customer_unique_id AS person, substring(customer_zip_code_prefix, 1, 3) AS area
  FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id) = 1
),
people AS (
  SELECT a.person, a.area, coalesce(t.spent, 0) AS spent, coalesce(t.buyer, 0) AS buyer
  FROM areas a LEFT JOIN totals t ON a.person = t.person
)
SELECT p.person AS customer_unique_id, p.area, count(q.person) AS neighbours,
       CAST(avg(q.buyer) AS DOUBLE) AS neighbour_buyer_share,
       CAST(sum(q.spent) AS DOUBLE) / nullif(count(q.person), 0) AS neighbour_spend
FROM people p LEFT JOIN people q ON p.area = q.area AND p.person <> q.person
GROUP BY p.person, p.area
