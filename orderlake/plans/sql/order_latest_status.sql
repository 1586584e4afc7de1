WITH c AS (SELECT order_id, count(*) AS copies FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id),
s AS (
  SELECT order_id, delivery_status, kafka_timestamp AS status_time FROM order_events
  WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT c.order_id, s.delivery_status, s.status_time, c.copies FROM c LEFT JOIN s USING (order_id)
