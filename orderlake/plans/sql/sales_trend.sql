SELECT window_start, window_end, sum(total_sales) AS total_sales FROM sales_windows GROUP BY 1, 2 ORDER BY 1
