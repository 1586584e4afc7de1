SELECT customer_id, name, email, phone, region, city_province, latitude, longitude FROM customer_dim
