SELECT CAST(sum(total_items) AS BIGINT) AS total_items FROM sales_windows
