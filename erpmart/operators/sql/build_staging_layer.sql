-- needs: stg_customer, stg_item, stg_warehouse, stg_sales_order, stg_sales_order_item, stg_sales_invoice, stg_sales_invoice_item, stg_stock_ledger, stg_item_variant_attribute, stg_bom, stg_work_order, stg_work_order_item, stg_job_card, stg_purchase_order, stg_purchase_order_item
SELECT 'stg_customer' AS table_name, count(*) AS row_count FROM stg_customer
UNION ALL
SELECT 'stg_item' AS table_name, count(*) AS row_count FROM stg_item
UNION ALL
SELECT 'stg_warehouse' AS table_name, count(*) AS row_count FROM stg_warehouse
UNION ALL
SELECT 'stg_sales_order' AS table_name, count(*) AS row_count FROM stg_sales_order
UNION ALL
SELECT 'stg_sales_order_item' AS table_name, count(*) AS row_count FROM stg_sales_order_item
UNION ALL
SELECT 'stg_sales_invoice' AS table_name, count(*) AS row_count FROM stg_sales_invoice
UNION ALL
SELECT 'stg_sales_invoice_item' AS table_name, count(*) AS row_count FROM stg_sales_invoice_item
UNION ALL
SELECT 'stg_stock_ledger' AS table_name, count(*) AS row_count FROM stg_stock_ledger
UNION ALL
SELECT 'stg_item_variant_attribute' AS table_name, count(*) AS row_count FROM stg_item_variant_attribute
UNION ALL
SELECT 'stg_bom' AS table_name, count(*) AS row_count FROM stg_bom
UNION ALL
SELECT 'stg_work_order' AS table_name, count(*) AS row_count FROM stg_work_order
UNION ALL
SELECT 'stg_work_order_item' AS table_name, count(*) AS row_count FROM stg_work_order_item
UNION ALL
SELECT 'stg_job_card' AS table_name, count(*) AS row_count FROM stg_job_card
UNION ALL
SELECT 'stg_purchase_order' AS table_name, count(*) AS row_count FROM stg_purchase_order
UNION ALL
SELECT 'stg_purchase_order_item' AS table_name, count(*) AS row_count FROM stg_purchase_order_item
