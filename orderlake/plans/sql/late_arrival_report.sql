WITH e AS (
  SELECT kafka_partition, kafka_offset, order_id, kafka_timestamp AS arrival,
         CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END AS event_time
  FROM order_events
), t AS (SELECT * FROM e WHERE event_time IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
              - INTERVAL 1 MINUTE AS watermark,
         time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end
  FROM t
)
SELECT kafka_partition, kafka_offset, order_id, event_time, window_end, arrival, watermark
FROM w WHERE watermark IS NOT NULL AND window_end <= watermark
