-- needs: stg_customer, stg_item, stg_warehouse, stg_sales_order, stg_sales_order_item, stg_sales_invoice, stg_sales_invoice_item, stg_stock_ledger, stg_item_variant_attribute, stg_bom, stg_work_order, stg_work_order_item, stg_job_card, stg_purchase_order, stg_purchase_order_item, dim_customer, dim_item, dim_item_attribute, dim_warehouse, fact_sales_order_line, fact_sales_invoice_line, fact_stock_movement, fact_material_shortage, fact_sales_order_readiness, fact_item_master_readiness, fact_work_order_readiness, fact_purchase_readiness, dim_date
SELECT 'mart' AS layer, 'dim_date' AS entity, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'raw' AS layer, 'warehouse' AS entity, count(*) AS row_count FROM warehouse
UNION ALL
SELECT 'raw' AS layer, 'customer_master' AS entity, count(*) AS row_count FROM customer_master
UNION ALL
SELECT 'raw' AS layer, 'item' AS entity, count(*) AS row_count FROM item
UNION ALL
SELECT 'raw' AS layer, 'sales_order' AS entity, count(*) AS row_count FROM sales_order
UNION ALL
SELECT 'raw' AS layer, 'sales_order_item' AS entity, count(*) AS row_count FROM sales_order_item
UNION ALL
SELECT 'raw' AS layer, 'sales_invoice' AS entity, count(*) AS row_count FROM sales_invoice
UNION ALL
SELECT 'raw' AS layer, 'sales_invoice_item' AS entity, count(*) AS row_count FROM sales_invoice_item
UNION ALL
SELECT 'raw' AS layer, 'stock_ledger_entry' AS entity, count(*) AS row_count FROM stock_ledger_entry
UNION ALL
SELECT 'raw' AS layer, 'bom' AS entity, count(*) AS row_count FROM bom
UNION ALL
SELECT 'raw' AS layer, 'work_order' AS entity, count(*) AS row_count FROM work_order
UNION ALL
SELECT 'raw' AS layer, 'job_card' AS entity, count(*) AS row_count FROM job_card
UNION ALL
SELECT 'raw' AS layer, 'purchase_order' AS entity, count(*) AS row_count FROM purchase_order
UNION ALL
SELECT 'staging' AS layer, 'stg_customer' AS entity, count(*) AS row_count FROM stg_customer
UNION ALL
SELECT 'staging' AS layer, 'stg_item' AS entity, count(*) AS row_count FROM stg_item
UNION ALL
SELECT 'staging' AS layer, 'stg_warehouse' AS entity, count(*) AS row_count FROM stg_warehouse
UNION ALL
SELECT 'staging' AS layer, 'stg_sales_order' AS entity, count(*) AS row_count FROM stg_sales_order
UNION ALL
SELECT 'staging' AS layer, 'stg_sales_order_item' AS entity, count(*) AS row_count FROM stg_sales_order_item
UNION ALL
SELECT 'staging' AS layer, 'stg_sales_invoice' AS entity, count(*) AS row_count FROM stg_sales_invoice
UNION ALL
SELECT 'staging' AS layer, 'stg_sales_invoice_item' AS entity, count(*) AS row_count FROM stg_sales_invoice_item
UNION ALL
SELECT 'staging' AS layer, 'stg_stock_ledger' AS entity, count(*) AS row_count FROM stg_stock_ledger
UNION ALL
SELECT 'staging' AS layer, 'stg_item_variant_attribute' AS entity, count(*) AS row_count FROM stg_item_variant_attribute
UNION ALL
SELECT 'staging' AS layer, 'stg_bom' AS entity, count(*) AS row_count FROM stg_bom
UNION ALL
SELECT 'staging' AS layer, 'stg_work_order' AS entity, count(*) AS row_count FROM stg_work_order
UNION ALL
SELECT 'staging' AS layer, 'stg_work_order_item' AS entity, count(*) AS row_count FROM stg_work_order_item
UNION ALL
SELECT 'staging' AS layer, 'stg_job_card' AS entity, count(*) AS row_count FROM stg_job_card
UNION ALL
SELECT 'staging' AS layer, 'stg_purchase_order' AS entity, count(*) AS row_count FROM stg_purchase_order
UNION ALL
SELECT 'staging' AS layer, 'stg_purchase_order_item' AS entity, count(*) AS row_count FROM stg_purchase_order_item
UNION ALL
SELECT 'mart' AS layer, 'dim_customer' AS entity, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'mart' AS layer, 'dim_item' AS entity, count(*) AS row_count FROM dim_item
UNION ALL
SELECT 'mart' AS layer, 'dim_item_attribute' AS entity, count(*) AS row_count FROM dim_item_attribute
UNION ALL
SELECT 'mart' AS layer, 'dim_warehouse' AS entity, count(*) AS row_count FROM dim_warehouse
UNION ALL
SELECT 'mart' AS layer, 'fact_sales_order_line' AS entity, count(*) AS row_count FROM fact_sales_order_line
UNION ALL
SELECT 'mart' AS layer, 'fact_sales_invoice_line' AS entity, count(*) AS row_count FROM fact_sales_invoice_line
UNION ALL
SELECT 'mart' AS layer, 'fact_stock_movement' AS entity, count(*) AS row_count FROM fact_stock_movement
UNION ALL
SELECT 'mart' AS layer, 'fact_material_shortage' AS entity, count(*) AS row_count FROM fact_material_shortage
UNION ALL
SELECT 'mart' AS layer, 'fact_sales_order_readiness' AS entity, count(*) AS row_count FROM fact_sales_order_readiness
UNION ALL
SELECT 'mart' AS layer, 'fact_item_master_readiness' AS entity, count(*) AS row_count FROM fact_item_master_readiness
UNION ALL
SELECT 'mart' AS layer, 'fact_work_order_readiness' AS entity, count(*) AS row_count FROM fact_work_order_readiness
UNION ALL
SELECT 'mart' AS layer, 'fact_purchase_readiness' AS entity, count(*) AS row_count FROM fact_purchase_readiness
