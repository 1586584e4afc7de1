SELECT delivery_status, count(*) AS order_count, sum(total_amount) AS total_sales,
       count(*) / (SELECT count(*) FROM silver_orders) AS order_share
FROM silver_orders GROUP BY delivery_status
