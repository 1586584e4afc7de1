WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY region, city_province ORDER BY total_sales DESC, window_start ASC) AS rn
  FROM sales_windows
)
SELECT region, city_province, window_start AS peak_window_start, total_sales AS peak_sales, total_items AS peak_items
FROM r WHERE rn = 1
