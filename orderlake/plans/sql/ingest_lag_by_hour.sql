WITH e AS (
  SELECT kafka_timestamp,
         CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) END AS et
  FROM order_events
), l AS (
  SELECT time_bucket(INTERVAL 1 HOUR, kafka_timestamp) AS hour_start,
         (epoch_us(kafka_timestamp) - epoch_us(et)) / 1e6 AS lag
  FROM e
)
SELECT hour_start, count(*) AS records, count(lag) AS timed, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 60) AS over_watermark
FROM l GROUP BY 1
