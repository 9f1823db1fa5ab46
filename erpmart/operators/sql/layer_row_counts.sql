-- needs: stg_sales_invoice, stg_sales_order, stg_customer, stg_item, stg_warehouse, stg_stock_ledger, dim_customer, dim_item, dim_warehouse, fact_sales_order_line, fact_sales_invoice_line, fact_stock_movement
SELECT 'Raw Layer' AS layer, 'Sales Invoices' AS entity, count(*) AS row_count FROM sales_invoice
UNION ALL
SELECT 'Raw Layer' AS layer, 'Sales Orders' AS entity, count(*) AS row_count FROM sales_order
UNION ALL
SELECT 'Raw Layer' AS layer, 'Customers' AS entity, count(*) AS row_count FROM customer_master
UNION ALL
SELECT 'Raw Layer' AS layer, 'Items' AS entity, count(*) AS row_count FROM item
UNION ALL
SELECT 'Raw Layer' AS layer, 'Warehouses' AS entity, count(*) AS row_count FROM warehouse
UNION ALL
SELECT 'Raw Layer' AS layer, 'Stock Ledger' AS entity, count(*) AS row_count FROM stock_ledger_entry
UNION ALL
SELECT 'Staging' AS layer, 'Sales Invoices' AS entity, count(*) AS row_count FROM stg_sales_invoice
UNION ALL
SELECT 'Staging' AS layer, 'Sales Orders' AS entity, count(*) AS row_count FROM stg_sales_order
UNION ALL
SELECT 'Staging' AS layer, 'Customers' AS entity, count(*) AS row_count FROM stg_customer
UNION ALL
SELECT 'Staging' AS layer, 'Items' AS entity, count(*) AS row_count FROM stg_item
UNION ALL
SELECT 'Staging' AS layer, 'Warehouses' AS entity, count(*) AS row_count FROM stg_warehouse
UNION ALL
SELECT 'Staging' AS layer, 'Stock Ledger' AS entity, count(*) AS row_count FROM stg_stock_ledger
UNION ALL
SELECT 'Mart' AS layer, 'Customers' AS entity, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'Mart' AS layer, 'Items' AS entity, count(*) AS row_count FROM dim_item
UNION ALL
SELECT 'Mart' AS layer, 'Warehouses' AS entity, count(*) AS row_count FROM dim_warehouse
UNION ALL
SELECT 'Mart' AS layer, 'Sales Order Lines' AS entity, count(*) AS row_count FROM fact_sales_order_line
UNION ALL
SELECT 'Mart' AS layer, 'Sales Invoice Lines' AS entity, count(*) AS row_count FROM fact_sales_invoice_line
UNION ALL
SELECT 'Mart' AS layer, 'Stock Movements' AS entity, count(*) AS row_count FROM fact_stock_movement
