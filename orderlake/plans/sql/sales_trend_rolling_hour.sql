WITH t AS (SELECT window_start, sum(total_sales) AS total_sales FROM sales_windows GROUP BY window_start)
SELECT a.window_start, a.total_sales, sum(b.total_sales) AS rolling_hour_sales
FROM t a JOIN t b ON b.window_start > a.window_start - INTERVAL 60 MINUTE AND b.window_start <= a.window_start
GROUP BY a.window_start, a.total_sales
