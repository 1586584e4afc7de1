WITH rebuilt AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start, region, city_province,
         sum(total_amount) AS silver_sales, CAST(sum(quantity) AS BIGINT) AS silver_items
  FROM silver_orders WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
), stored AS (
  SELECT window_start, region, city_province, total_sales AS gold_sales, total_items AS gold_items FROM sales_windows
), j AS (
  SELECT coalesce(s.window_start, r.window_start) AS window_start, coalesce(s.region, r.region) AS region,
         coalesce(s.city_province, r.city_province) AS city_province,
         s.gold_sales, r.silver_sales, s.gold_items, r.silver_items,
         CASE WHEN s.window_start IS NULL THEN 'silver_only'
              WHEN r.window_start IS NULL THEN 'gold_only'
              WHEN s.gold_sales IS DISTINCT FROM r.silver_sales OR s.gold_items IS DISTINCT FROM r.silver_items THEN 'differs'
         END AS status
  FROM stored s FULL OUTER JOIN rebuilt r
    ON s.window_start = r.window_start AND s.region = r.region AND s.city_province = r.city_province
)
SELECT * FROM j WHERE status IS NOT NULL
