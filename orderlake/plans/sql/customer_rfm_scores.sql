WITH customers AS (
    SELECT customer_id, MAX(timestamp) AS last_order_time, COUNT(*) AS order_count, SUM(total_amount) AS total_sales
    FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY 1
), n AS (SELECT COUNT(*) AS n FROM customers)
SELECT customer_id, last_order_time, order_count, total_sales,
    1 + (5 * (RANK() OVER (ORDER BY last_order_time NULLS FIRST) - 1)) // n,
    1 + (5 * (RANK() OVER (ORDER BY order_count) - 1)) // n,
    1 + (5 * (RANK() OVER (ORDER BY total_sales) - 1)) // n
FROM customers, n
