SELECT region, city_province, min(latitude) AS latitude, min(longitude) AS longitude, sum(total_amount) AS total_sales
FROM silver_orders GROUP BY region, city_province
