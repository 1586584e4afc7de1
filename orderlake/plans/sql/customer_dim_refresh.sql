WITH ordering AS (SELECT DISTINCT customer_id FROM order_events WHERE customer_id IS NOT NULL),
placed AS (
    SELECT customer_id, region, city_province, latitude, longitude,
        ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS n
    FROM order_events WHERE region IS NOT NULL AND city_province IS NOT NULL
)
SELECT customer_id, name, email, phone, region, city_province, latitude, longitude FROM customer_dim
UNION ALL
SELECT o.customer_id, NULL, NULL, NULL, p.region, p.city_province, p.latitude, p.longitude
FROM ordering o LEFT JOIN placed p ON p.customer_id = o.customer_id AND p.n = 1
WHERE o.customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE customer_id IS NOT NULL)
