WITH latest AS (
    SELECT * FROM suppliers
    WHERE extract_date = (SELECT max(extract_date) FROM suppliers) AND status = 'active'
), primaries AS (
    SELECT supplier_id, c.contact_name, c.phone, c.email
    FROM (SELECT supplier_id, unnest(contacts) AS c FROM latest)
    WHERE c.is_primary
)
SELECT s.supplier_id, s.name, s.drug_license_no, s.license_expiry_date,
       CAST(s.license_expiry_date - DATE '2026-07-01' AS INTEGER) AS days_until_expiry,
       CASE
           WHEN s.license_expiry_date - DATE '2026-07-01' < 0 THEN 'EXPIRED'
           WHEN s.license_expiry_date - DATE '2026-07-01' <= 30 THEN 'CRITICAL'
           WHEN s.license_expiry_date - DATE '2026-07-01' <= 90 THEN 'WARNING'
           ELSE 'VALID'
       END AS license_status,
       p.contact_name, p.phone AS contact_phone, p.email AS contact_email
FROM latest s
LEFT JOIN primaries p ON p.supplier_id = s.supplier_id
