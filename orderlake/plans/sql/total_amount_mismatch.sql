SELECT kafka_partition, kafka_offset, order_id, price, quantity, total_amount, price * quantity AS expected_total,
       total_amount - price * quantity AS difference
FROM order_events
WHERE price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL AND NOT (total_amount = price * quantity)
