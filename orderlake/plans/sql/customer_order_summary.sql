SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items,
       min("timestamp") AS first_order_time, max("timestamp") AS last_order_time
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
