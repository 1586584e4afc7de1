WITH pairs AS (
  SELECT region, city_province, latitude, longitude, count(*) AS n FROM silver_orders
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT region, city_province, count(*) AS coordinate_pairs, CAST(sum(n) AS BIGINT) AS orders,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 2
