SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day, count(*) AS order_count,
       sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1
