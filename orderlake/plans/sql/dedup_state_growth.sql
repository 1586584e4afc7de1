WITH r AS (
  SELECT CAST(timezone('UTC', kafka_timestamp) AS DATE) AS d, count(*) AS records FROM order_events GROUP BY 1
), k AS (
  SELECT CAST(timezone('UTC', min(kafka_timestamp)) AS DATE) AS d FROM order_events GROUP BY order_id
), n AS (SELECT d, count(*) AS new_keys FROM k GROUP BY d)
SELECT r.d AS arrival_date, r.records, CAST(coalesce(n.new_keys, 0) AS BIGINT) AS new_keys,
       CAST(sum(coalesce(n.new_keys, 0)) OVER (ORDER BY r.d) AS BIGINT) AS total_keys
FROM r LEFT JOIN n ON r.d = n.d
