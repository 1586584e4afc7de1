SELECT product_id, product_name, category, price FROM product_dim
