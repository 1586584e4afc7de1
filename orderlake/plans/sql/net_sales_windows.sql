SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       region, city_province, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items,
       coalesce(sum(total_amount) FILTER (WHERE delivery_status IS NULL OR delivery_status NOT IN ('cancelled', 'returned')), 0) AS net_sales,
       CAST(coalesce(sum(quantity) FILTER (WHERE delivery_status IS NULL OR delivery_status NOT IN ('cancelled', 'returned')), 0) AS BIGINT) AS net_items
FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
