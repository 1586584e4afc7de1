WITH v AS (
  SELECT customer_id, region, city_province, latitude, longitude, count(*) AS rows
  FROM customer_dim GROUP BY 1, 2, 3, 4, 5
), c AS (SELECT customer_id, count(*) AS versions FROM v GROUP BY customer_id)
SELECT v.customer_id, region, city_province, latitude, longitude, rows, versions
FROM v JOIN c USING (customer_id) WHERE versions >= 2
