SELECT order_id, timestamp, customer_id, product_id, category, price, quantity, total_amount, payment_method,
    region, city_province, latitude, longitude, delivery_status, timestamp::DATE AS event_date
FROM silver_orders
