WITH latest AS (
    SELECT * FROM products WHERE extract_date = (SELECT max(extract_date) FROM products)
), lines AS (
    SELECT i.sale_id, i.user_id, i.customer_id, i.invoice_number,
           i.sale_timestamp AT TIME ZONE 'UTC' AS sale_timestamp, unnest(i.lines) AS l
    FROM invoices i
)
SELECT l.l.sale_item_id AS sale_item_id, l.sale_id, l.invoice_number, l.sale_timestamp,
       l.l.product_id AS product_id, p.brand_name, p.generic_name, p.status AS product_status,
       l.l.quantity_sold AS quantity_sold, l.l.line_total AS line_total,
       c.full_name AS customer_name, u.username AS dispensed_by
FROM lines l
JOIN latest p ON p.product_id = l.l.product_id AND p.status IN ('recalled', 'banned')
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN users u ON u.user_id = l.user_id
ORDER BY l.sale_timestamp DESC NULLS LAST, sale_item_id
