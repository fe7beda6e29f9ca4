-- Valid orders per purchase day and status.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the streaming job.
WITH valid AS (
  SELECT order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS purchase_ts
  FROM purchase_orders
)
SELECT CAST(purchase_ts AS DATE) AS purchase_date, order_status, CAST(count(*) AS BIGINT) AS orders
FROM valid WHERE purchase_ts IS NOT NULL
GROUP BY 1, 2
