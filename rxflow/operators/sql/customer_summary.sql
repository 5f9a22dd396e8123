WITH sales AS (
    SELECT customer_id, count(DISTINCT sale_id) AS total_purchases,
           sum(total_amount_payable) FILTER (WHERE status = 'completed') AS lifetime_value,
           min(sale_timestamp) AS first_purchase_date, max(sale_timestamp) AS last_purchase_date
    FROM invoices
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), rx AS (
    SELECT customer_id, count(DISTINCT prescription_id) AS total_prescriptions
    FROM prescriptions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT c.customer_id, c.full_name, c.phone, c.email, c.date_of_birth,
       CAST(date_part('year', age(DATE '2026-07-01', c.date_of_birth)) AS INTEGER) AS age_years,
       c.government_id IS NOT NULL AS id_verified,
       CAST(coalesce(s.total_purchases, 0) AS BIGINT) AS total_purchases,
       CAST(s.lifetime_value AS DECIMAL(22, 2)) AS lifetime_value,
       s.first_purchase_date AT TIME ZONE 'UTC' AS first_purchase_date,
       s.last_purchase_date AT TIME ZONE 'UTC' AS last_purchase_date,
       CAST(coalesce(r.total_prescriptions, 0) AS BIGINT) AS total_prescriptions
FROM customers c
LEFT JOIN sales s ON s.customer_id = c.customer_id
LEFT JOIN rx r ON r.customer_id = c.customer_id
