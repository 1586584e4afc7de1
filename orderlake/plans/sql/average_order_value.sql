SELECT avg(total_amount) AS avg_order_value FROM silver_orders
