-- Accounts linked by an equal email (lower case, trimmed) or phone (digits), however long the chain.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, 'e' || regexp_replace(lower(email), '^\s+|\s+$', '', 'g') AS contact FROM customer_dim
    UNION SELECT DISTINCT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customer_dim
), used AS (SELECT * FROM contacts WHERE length(contact) > 1),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM used a JOIN used b USING (contact)),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM customer_dim
    UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT customer_id, min(other) AS group_id, count(*) AS accounts FROM reached GROUP BY customer_id
