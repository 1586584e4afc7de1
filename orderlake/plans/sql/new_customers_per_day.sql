WITH f AS (
  SELECT customer_id, min("timestamp") AS t FROM silver_orders
  WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY customer_id
)
SELECT CAST(timezone('UTC', t) AS DATE) AS order_date, count(*) AS new_customers FROM f GROUP BY 1
