WITH c AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
  FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id ASC) AS INTEGER) AS rank FROM c
)
SELECT rank, customer_id, order_count, total_sales, total_items FROM r WHERE rank <= 20
