WITH latest AS (
    SELECT * FROM suppliers
    WHERE extract_date = (SELECT max(extract_date) FROM suppliers) AND status = 'active'
), primaries AS (
    SELECT supplier_id, c.contact_name, c.role AS contact_role, c.phone AS contact_phone, c.email AS contact_email
    FROM (SELECT supplier_id, unnest(contacts) AS c FROM latest)
    WHERE c.is_primary
), shipping AS (
    SELECT supplier_id, a.address_line_1, a.city, a.state, a.pincode
    FROM (SELECT supplier_id, unnest(addresses) AS a FROM latest)
    WHERE a.type = 'shipping'
)
SELECT s.supplier_id, s.name, s.gstin, s.supplier_type, s.payment_terms, s.typical_lead_time_days,
       p.contact_name, p.contact_role, p.contact_phone, p.contact_email,
       a.address_line_1, a.city, a.state, a.pincode
FROM latest s
LEFT JOIN primaries p ON p.supplier_id = s.supplier_id
LEFT JOIN shipping a ON a.supplier_id = s.supplier_id
