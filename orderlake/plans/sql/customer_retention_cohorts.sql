WITH active AS (
    SELECT DISTINCT customer_id, timestamp::DATE AS day FROM silver_orders
    WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL
), firsts AS (SELECT customer_id, MIN(day) AS cohort_date FROM active GROUP BY 1),
sizes AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_date, day - cohort_date AS days_since, ANY_VALUE(cohort_size), COUNT(*), COUNT(*) / ANY_VALUE(cohort_size)
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day
