WITH linked AS (
    SELECT prescription_id, count(DISTINCT sale_id) AS linked_sales
    FROM invoices
    WHERE status = 'completed' AND prescription_id IS NOT NULL
    GROUP BY prescription_id
)
SELECT p.prescription_id, p.customer_id, c.full_name AS customer_name, p.doctor_name, p.prescription_date,
       CAST(coalesce(len(p.items), 0) AS BIGINT) AS prescribed_products,
       CAST(coalesce(l.linked_sales, 0) AS BIGINT) AS linked_sales,
       coalesce(l.linked_sales, 0) > 0 AS fulfilled
FROM prescriptions p
LEFT JOIN linked l ON l.prescription_id = p.prescription_id
LEFT JOIN customers c ON c.customer_id = p.customer_id
