WITH typed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
                THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END AS "timestamp",
           coalesce(price, 0.0) AS price,
           coalesce(quantity, 1) AS quantity,
           coalesce(price, 0.0) * coalesce(quantity, 1) AS total_amount)
  FROM order_events
), firsts AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
), silver AS (
  SELECT order_id, "timestamp", customer_id, product_id, category, price, quantity, total_amount, payment_method,
         region, city_province, latitude, longitude, delivery_status
  FROM firsts WHERE region IS NOT NULL AND city_province IS NOT NULL
), latest AS (
  SELECT order_id, delivery_status, kafka_timestamp FROM order_events WHERE order_id IS NOT NULL AND delivery_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT silver.order_id, date_trunc('minute', "timestamp"), date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE,
       region, city_province, -total_amount, -quantity, latest.delivery_status, latest.kafka_timestamp
FROM silver JOIN latest USING (order_id)
WHERE "timestamp" IS NOT NULL AND latest.delivery_status IN ('cancelled', 'returned')
