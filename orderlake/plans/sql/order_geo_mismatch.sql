SELECT e.kafka_partition, e.kafka_offset, e.order_id, e.customer_id, e.region AS order_region, e.city_province AS order_province
FROM order_events e
WHERE e.customer_id IN (SELECT customer_id FROM customer_dim)
  AND NOT EXISTS (
    SELECT 1 FROM customer_dim d
    WHERE d.customer_id = e.customer_id
      AND d.region IS NOT DISTINCT FROM e.region AND d.city_province IS NOT DISTINCT FROM e.city_province)
