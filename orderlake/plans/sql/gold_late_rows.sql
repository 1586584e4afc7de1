WITH typed AS (
  SELECT * REPLACE (
           CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
                THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END AS "timestamp")
  FROM order_events
), firsts AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
), timed AS (
  SELECT order_id, "timestamp" AS event_time, kafka_timestamp AS arrival,
         time_bucket(INTERVAL 1 MINUTE, kafka_timestamp) AS batch_start
  FROM firsts WHERE region IS NOT NULL AND city_province IS NOT NULL AND "timestamp" IS NOT NULL
), per_batch AS (
  SELECT batch_start, max(event_time) AS m FROM timed GROUP BY batch_start
), marks AS (
  SELECT batch_start,
         max(m) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM per_batch
)
SELECT t.order_id, t.event_time, time_bucket(INTERVAL 1 MINUTE, t.event_time) + INTERVAL 1 MINUTE AS window_end,
       t.arrival, t.batch_start, m.watermark
FROM timed t JOIN marks m USING (batch_start)
WHERE m.watermark IS NOT NULL AND time_bucket(INTERVAL 1 MINUTE, t.event_time) + INTERVAL 1 MINUTE <= m.watermark
