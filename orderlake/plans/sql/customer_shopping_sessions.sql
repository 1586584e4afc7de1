WITH paired AS (
  SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY customer_id ORDER BY "timestamp", order_id) AS pause
  FROM silver_orders WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY customer_id ORDER BY "timestamp", order_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM paired
)
SELECT customer_id, min("timestamp"), max("timestamp"), count(*), count(DISTINCT product_id), sum(total_amount), sum(quantity)
FROM numbered GROUP BY customer_id, visit
