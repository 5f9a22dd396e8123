WITH lists AS (
    SELECT 'product' AS list, product_id AS id, brand_name AS name, generic_name AS detail
    FROM products WHERE extract_date = (SELECT max(extract_date) FROM products)
    UNION ALL
    SELECT 'supplier', supplier_id, name, gstin
    FROM suppliers WHERE extract_date = (SELECT max(extract_date) FROM suppliers)
    UNION ALL
    SELECT 'warehouse', location_id, name, temperature_range
    FROM warehouse_locations WHERE extract_date = (SELECT max(extract_date) FROM warehouse_locations)
)
SELECT list, id, name, detail,
       CAST(row_number() OVER (PARTITION BY list ORDER BY name COLLATE "C" NULLS LAST, id COLLATE "C") AS INTEGER) AS position
FROM lists
