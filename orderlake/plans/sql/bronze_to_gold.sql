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
)
, gold AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
         time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
         region, city_province, sum(total_amount) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_items
  FROM silver WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM gold WHERE window_end <= (SELECT max("timestamp") FROM silver) - INTERVAL 1 MINUTE
