WITH sold AS (
    SELECT DISTINCT customer_id, product_id FROM silver_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), buyers AS (SELECT product_id, COUNT(*) AS buyers FROM sold GROUP BY 1),
shared AS (
    SELECT a.product_id, b.product_id AS other, COUNT(*) AS n
    FROM sold a JOIN sold b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
), ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY n DESC, other) AS rank FROM shared)
SELECT product_id, rank, other, n, n / buyers FROM ranked JOIN buyers USING (product_id) WHERE rank <= 5
