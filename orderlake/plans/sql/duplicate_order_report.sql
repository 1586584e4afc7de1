WITH v AS (
  SELECT order_id, count(*) AS n FROM order_events WHERE order_id IS NOT NULL
  GROUP BY order_id, "timestamp", customer_id, product_id, category, price, quantity, total_amount, payment_method,
           region, city_province, latitude, longitude, delivery_status
), c AS (
  SELECT order_id, count(*) AS copies, min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
  FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
)
SELECT c.order_id, c.copies, (SELECT count(*) FROM v WHERE v.order_id = c.order_id) AS versions, c.first_arrival, c.last_arrival
FROM c
