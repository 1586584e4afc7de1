WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn
  FROM order_events
)
SELECT kafka_partition, kafka_offset, order_id,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'missing_geography' END AS reason
FROM ranked WHERE rn > 1 OR region IS NULL OR city_province IS NULL
