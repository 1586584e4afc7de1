WITH e AS (
  SELECT region, city_province, max("timestamp") AS latest_event_time
  FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT region, city_province, max(window_end) AS latest_window_end FROM sales_windows GROUP BY 1, 2
)
SELECT coalesce(e.region, g.region) AS region, coalesce(e.city_province, g.city_province) AS city_province,
       e.latest_event_time, g.latest_window_end,
       (epoch_us(e.latest_event_time) - epoch_us(g.latest_window_end)) / 1e6 AS gap_seconds
FROM e FULL OUTER JOIN g ON e.region = g.region AND e.city_province = g.city_province
