SELECT category, count(*) AS order_count, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
FROM silver_orders GROUP BY category
