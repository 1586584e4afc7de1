SELECT payment_method, count(*) AS order_count, sum(total_amount) AS total_sales,
       count(*) / (SELECT count(*) FROM silver_orders) AS order_share,
       sum(total_amount) / nullif((SELECT sum(total_amount) FROM silver_orders), 0) AS sales_share
FROM silver_orders GROUP BY payment_method
