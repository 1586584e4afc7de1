WITH typed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
                THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END AS "timestamp",
           coalesce(price, 0.0) AS price,
           coalesce(quantity, 1) AS quantity,
           coalesce(price, 0.0) * coalesce(quantity, 1) AS total_amount)
  FROM order_events
), arrived AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS copy
  FROM typed WHERE order_id IS NOT NULL
), lost AS (
  SELECT * FROM arrived WHERE copy = 1 AND (region IS NULL OR city_province IS NULL)
), resends AS (
  SELECT *, 'resend' AS source FROM arrived
  WHERE region IS NOT NULL AND city_province IS NOT NULL AND order_id IN (SELECT order_id FROM lost)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY copy) = 1
), homes AS (
  SELECT customer_id, ANY_VALUE(region) AS region, ANY_VALUE(city_province) AS city_province
  FROM (SELECT DISTINCT customer_id, region, city_province FROM customer_dim WHERE region IS NOT NULL AND city_province IS NOT NULL)
  GROUP BY customer_id HAVING COUNT(*) = 1
), moved AS (
  SELECT lost.* REPLACE (homes.region AS region, homes.city_province AS city_province), 'customer' AS source
  FROM lost JOIN homes USING (customer_id) WHERE order_id NOT IN (SELECT order_id FROM resends)
)
SELECT order_id, "timestamp", customer_id, product_id, category, price, quantity, total_amount, payment_method,
       region, city_province, latitude, longitude, delivery_status, source
FROM (SELECT * FROM resends UNION ALL SELECT * FROM moved)
