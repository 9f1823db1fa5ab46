-- needs: stg_warehouse, stg_customer, stg_sales_order, stg_sales_invoice, stg_stock_ledger, stg_bom, stg_work_order, stg_job_card, stg_purchase_order
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT 'warehouse' AS table_name, CASE WHEN name IN (SELECT warehouse_id FROM stg_warehouse) THEN 'staged' ELSE 'group' END AS outcome FROM warehouse
    UNION ALL
    SELECT 'customer_master', CASE WHEN name IN (SELECT customer_id FROM stg_customer) THEN 'staged' WHEN disabled IS DISTINCT FROM 0 THEN 'disabled' ELSE 'internal' END FROM customer_master
    UNION ALL
    SELECT 'item', 'staged' FROM item
    UNION ALL
    SELECT 'sales_order', CASE WHEN name IN (SELECT order_id FROM stg_sales_order) THEN 'staged' WHEN docstatus <> 1 THEN 'docstatus'
       WHEN customer IS NULL OR customer NOT IN (SELECT name FROM customer_master) THEN 'unknown customer' ELSE 'customer not staged' END FROM sales_order
    UNION ALL
    SELECT 'bom', CASE WHEN name IN (SELECT bom_id FROM stg_bom) THEN 'staged' WHEN docstatus <> 1 THEN 'docstatus' ELSE 'inactive' END FROM bom
    UNION ALL
    SELECT 'sales_invoice', CASE WHEN name IN (SELECT invoice_id FROM stg_sales_invoice) THEN 'staged' ELSE 'docstatus' END FROM sales_invoice
    UNION ALL
    SELECT 'work_order', CASE WHEN name IN (SELECT work_order_id FROM stg_work_order) THEN 'staged' ELSE 'docstatus' END FROM work_order
    UNION ALL
    SELECT 'job_card', CASE WHEN name IN (SELECT job_card_id FROM stg_job_card) THEN 'staged' ELSE 'docstatus' END FROM job_card
    UNION ALL
    SELECT 'purchase_order', CASE WHEN name IN (SELECT po_id FROM stg_purchase_order) THEN 'staged' ELSE 'docstatus' END FROM purchase_order
    UNION ALL
    SELECT 'material_request', CASE WHEN docstatus = 1 THEN 'staged' ELSE 'docstatus' END FROM material_request
    UNION ALL
    SELECT 'sales_order_item', CASE WHEN l.parent IN (SELECT order_id FROM stg_sales_order) THEN 'staged' WHEN l.parent IN (SELECT name FROM sales_order) THEN 'header not staged' ELSE 'no header' END FROM sales_order_item l
    UNION ALL
    SELECT 'sales_invoice_item', CASE WHEN l.parent IN (SELECT invoice_id FROM stg_sales_invoice) THEN 'staged' WHEN l.parent IN (SELECT name FROM sales_invoice) THEN 'header not staged' ELSE 'no header' END FROM sales_invoice_item l
    UNION ALL
    SELECT 'material_request_item', CASE WHEN l.parent IN (SELECT name FROM material_request WHERE docstatus = 1) THEN 'staged' WHEN l.parent IN (SELECT name FROM material_request) THEN 'header not staged' ELSE 'no header' END FROM material_request_item l
    UNION ALL
    SELECT 'stock_ledger_entry', CASE WHEN name NOT IN (SELECT entry_id FROM stg_stock_ledger) THEN 'cancelled' WHEN row_number() OVER (PARTITION BY name) = 1 THEN 'staged' ELSE 'repeated' END FROM stock_ledger_entry
) GROUP BY table_name, outcome
