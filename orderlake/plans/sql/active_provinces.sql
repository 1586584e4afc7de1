SELECT count(DISTINCT city_province) AS active_provinces FROM sales_windows
