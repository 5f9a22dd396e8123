WITH orders AS (
    SELECT * FROM purchase_orders WHERE status IS DISTINCT FROM 'cancelled' AND len(lines) > 0
), totals AS (
    SELECT po_id, sum(l.line_total) AS po_total_amount
    FROM (SELECT po_id, unnest(lines) AS l FROM orders)
    GROUP BY po_id
), paid AS (
    SELECT related_po_id AS po_id, sum(amount) AS amount_paid
    FROM payments
    WHERE status = 'completed' AND related_po_id IS NOT NULL
    GROUP BY related_po_id
), sup AS (
    SELECT supplier_id, name FROM suppliers WHERE extract_date = (SELECT max(extract_date) FROM suppliers)
)
SELECT o.po_id, o.po_number, o.supplier_id, s.name AS supplier_name, o.order_date, o.status AS po_status,
       CAST(t.po_total_amount AS DECIMAL(22, 2)) AS po_total_amount,
       CAST(coalesce(p.amount_paid, 0) AS DECIMAL(22, 2)) AS amount_paid,
       CAST(t.po_total_amount - coalesce(p.amount_paid, 0) AS DECIMAL(23, 2)) AS outstanding_amount,
       CAST(DATE '2026-07-01' - o.order_date AS INTEGER) AS age_days
FROM orders o
JOIN totals t ON t.po_id = o.po_id
LEFT JOIN paid p ON p.po_id = o.po_id
LEFT JOIN sup s ON s.supplier_id = o.supplier_id
WHERE t.po_total_amount - coalesce(p.amount_paid, 0) > 0
ORDER BY outstanding_amount DESC, o.po_id
