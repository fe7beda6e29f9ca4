-- Every order line with its English category.
-- Reference SQL (DuckDB) over the source tables registered as views under
-- their own names; used by the test suite to check the Spark job.
WITH cats AS (
  SELECT p.product_id, t.product_category_name_english AS category_english
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, c.category_english
  FROM order_items i LEFT JOIN cats c ON i.product_id = c.product_id
)
SELECT order_id, order_item_id, product_id, price, category_english FROM items
