SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, count(*) AS order_count, sum(total_amount) AS total_sales,
       sum(total_amount) / count(*) AS avg_order_value
FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1
