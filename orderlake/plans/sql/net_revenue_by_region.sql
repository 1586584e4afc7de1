SELECT region, sum(total_amount) AS gross_sales,
       coalesce(sum(total_amount) FILTER (WHERE delivery_status IN ('cancelled', 'returned')), 0) AS excluded_sales,
       sum(total_amount) - coalesce(sum(total_amount) FILTER (WHERE delivery_status IN ('cancelled', 'returned')), 0) AS net_sales
FROM silver_orders GROUP BY region
