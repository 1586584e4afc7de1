SELECT region, sum(total_sales) AS total_sales, CAST(sum(total_items) AS BIGINT) AS total_items,
       sum(total_sales) / nullif((SELECT sum(total_sales) FROM sales_windows), 0) AS sales_share,
       sum(total_items) / nullif((SELECT sum(total_items) FROM sales_windows), 0) AS items_share
FROM sales_windows GROUP BY region
