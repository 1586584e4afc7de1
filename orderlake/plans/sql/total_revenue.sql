SELECT sum(total_sales) AS total_sales FROM sales_windows
