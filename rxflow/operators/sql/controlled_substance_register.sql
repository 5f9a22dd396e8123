WITH latest AS (
    SELECT * FROM products WHERE extract_date = (SELECT max(extract_date) FROM products)
), lines AS (
    SELECT i.sale_id, i.user_id, i.customer_id, i.prescription_id, i.invoice_number,
           i.sale_timestamp AT TIME ZONE 'UTC' AS sale_timestamp, unnest(i.lines) AS l
    FROM invoices i
    WHERE i.status = 'completed'
)
SELECT l.l.sale_item_id AS sale_item_id, l.sale_id, l.invoice_number, l.sale_timestamp,
       l.l.product_id AS product_id, p.brand_name, p.generic_name, p.drug_schedule,
       l.l.quantity_sold AS quantity_sold, l.l.mrp_at_sale AS mrp_at_sale,
       l.l.price_per_unit_at_sale AS price_per_unit_at_sale,
       l.customer_id, c.full_name AS customer_name, c.government_id, l.prescription_id,
       rx.doctor_name, rx.prescription_date, l.prescription_id IS NULL AS missing_prescription,
       u.username AS dispensed_by
FROM lines l
JOIN latest p ON p.product_id = l.l.product_id AND p.drug_schedule IN ('Schedule H1', 'Schedule X', 'NDPS')
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN prescriptions rx ON rx.prescription_id = l.prescription_id
LEFT JOIN users u ON u.user_id = l.user_id
ORDER BY l.sale_timestamp DESC NULLS LAST, sale_item_id
