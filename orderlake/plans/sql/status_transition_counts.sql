WITH s AS (
  SELECT order_id, delivery_status,
         lag(delivery_status) OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS prev
  FROM order_events WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
)
SELECT prev AS from_status, delivery_status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE prev IS NOT NULL AND prev <> delivery_status GROUP BY 1, 2
