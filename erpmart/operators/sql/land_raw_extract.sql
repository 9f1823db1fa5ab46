-- needs: 
SELECT 'warehouse' AS table_name, count(*) AS row_count FROM warehouse
UNION ALL
SELECT 'customer_master' AS table_name, count(*) AS row_count FROM customer_master
UNION ALL
SELECT 'item' AS table_name, count(*) AS row_count FROM item
UNION ALL
SELECT 'sales_order' AS table_name, count(*) AS row_count FROM sales_order
UNION ALL
SELECT 'sales_order_item' AS table_name, count(*) AS row_count FROM sales_order_item
UNION ALL
SELECT 'sales_invoice' AS table_name, count(*) AS row_count FROM sales_invoice
UNION ALL
SELECT 'sales_invoice_item' AS table_name, count(*) AS row_count FROM sales_invoice_item
UNION ALL
SELECT 'stock_ledger_entry' AS table_name, count(*) AS row_count FROM stock_ledger_entry
UNION ALL
SELECT 'bom' AS table_name, count(*) AS row_count FROM bom
UNION ALL
SELECT 'work_order' AS table_name, count(*) AS row_count FROM work_order
UNION ALL
SELECT 'job_card' AS table_name, count(*) AS row_count FROM job_card
UNION ALL
SELECT 'purchase_order' AS table_name, count(*) AS row_count FROM purchase_order
