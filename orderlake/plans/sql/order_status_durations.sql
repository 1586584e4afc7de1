WITH s AS (
  SELECT order_id, delivery_status, kafka_timestamp,
         lag(delivery_status) OVER w AS prev_status,
         lag(kafka_timestamp) OVER w AS prev_time
  FROM order_events WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
), c AS (
  SELECT prev_status, delivery_status, order_id, (epoch_us(kafka_timestamp) - epoch_us(prev_time)) / 1e6 AS secs
  FROM s WHERE prev_status IS NOT NULL AND prev_status <> delivery_status
)
SELECT prev_status AS from_status, delivery_status AS to_status, count(*) AS changes,
       count(DISTINCT order_id) AS orders, avg(secs) AS avg_seconds, min(secs) AS min_seconds, max(secs) AS max_seconds
FROM c GROUP BY 1, 2
