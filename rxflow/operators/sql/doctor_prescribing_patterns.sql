WITH latest AS (
    SELECT * FROM products WHERE extract_date = (SELECT max(extract_date) FROM products)
), items AS (
    SELECT prescription_id, doctor_name, prescription_date, unnest(items).product_id AS product_id
    FROM prescriptions
)
SELECT i.doctor_name, i.product_id, p.brand_name, p.generic_name, p.drug_schedule, p.therapeutic_class,
       count(DISTINCT i.prescription_id) AS total_prescriptions, max(i.prescription_date) AS last_prescription_date
FROM items i
JOIN latest p ON p.product_id = i.product_id
GROUP BY ALL
ORDER BY total_prescriptions DESC, doctor_name NULLS LAST, product_id
