SELECT kafka_partition, kafka_offset, order_id, customer_id, product_id,
       (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim)) AS missing_customer,
       (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim)) AS missing_product
FROM order_events
WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim))
   OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim))
