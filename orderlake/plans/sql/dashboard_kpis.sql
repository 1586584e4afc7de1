SELECT (SELECT sum(total_sales) FROM sales_windows) AS total_sales,
       (SELECT avg(total_amount) FROM silver_orders) AS avg_order_value,
       (SELECT CAST(sum(total_items) AS BIGINT) FROM sales_windows) AS total_items,
       (SELECT count(DISTINCT city_province) FROM sales_windows) AS active_provinces
