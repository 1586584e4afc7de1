WITH p AS (
  SELECT category, product_id, count(*) AS order_count, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
  FROM silver_orders WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY category, product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_id ASC) AS INTEGER) AS rank FROM p
)
SELECT category, rank, product_id, order_count, total_sales, total_items FROM r WHERE rank <= 10
