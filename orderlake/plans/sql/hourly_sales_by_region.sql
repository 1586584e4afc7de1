SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       region, count(*) AS order_count, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
