SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS order_date, region, city_province, count(*) AS order_count,
       sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
