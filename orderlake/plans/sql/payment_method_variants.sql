WITH s AS (
  SELECT payment_method AS variant, lower(trim(payment_method)) AS normalized, count(*) AS records
  FROM order_events WHERE payment_method IS NOT NULL GROUP BY 1, 2
)
SELECT variant, normalized, records FROM s
WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING count(*) >= 2)
