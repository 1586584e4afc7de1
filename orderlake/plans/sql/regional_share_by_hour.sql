WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, region, sum(total_sales) AS total_sales
  FROM sales_windows GROUP BY 1, 2
)
SELECT hour_start, region, total_sales,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY hour_start), 0) AS sales_share
FROM h
