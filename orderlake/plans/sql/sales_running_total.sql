SELECT region, city_province, window_start, total_sales,
       sum(total_sales) OVER (PARTITION BY region, city_province ORDER BY window_start
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales,
       CAST(sum(total_items) OVER (PARTITION BY region, city_province ORDER BY window_start
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_items
FROM sales_windows
