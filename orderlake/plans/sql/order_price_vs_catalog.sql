WITH cat AS (SELECT product_id, CAST(price AS DOUBLE) AS price FROM product_dim WHERE price IS NOT NULL)
SELECT s.order_id, s.product_id, s.price,
       (SELECT min(price) FROM cat WHERE cat.product_id = s.product_id) AS catalog_min_price,
       (SELECT max(price) FROM cat WHERE cat.product_id = s.product_id) AS catalog_max_price
FROM silver_orders s
WHERE s.price > 0
  AND EXISTS (SELECT 1 FROM cat WHERE cat.product_id = s.product_id)
  AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.product_id = s.product_id AND cat.price = s.price)
