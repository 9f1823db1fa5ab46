-- needs:
SELECT 'raw' AS layer, 'material_request' AS entity, count(*) AS row_count FROM material_request
UNION ALL
SELECT 'raw', 'material_request_item', count(*) FROM material_request_item
UNION ALL
SELECT 'staging', 'stg_material_request', count(*) FROM material_request WHERE docstatus = 1
UNION ALL
SELECT 'staging', 'stg_material_request_item', count(*) FROM material_request_item
WHERE parent IN (SELECT name FROM material_request WHERE docstatus = 1)
