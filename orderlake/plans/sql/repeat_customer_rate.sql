WITH c AS (SELECT customer_id, count(*) AS n FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n >= 2)) / count(*) END AS repeat_rate
FROM c
