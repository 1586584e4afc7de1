SELECT region, city_province, count(DISTINCT customer_id) AS customers, count(*) AS orders
FROM silver_orders GROUP BY region, city_province
