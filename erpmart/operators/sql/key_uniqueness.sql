-- needs: dim_customer, dim_item, dim_warehouse, fact_material_shortage, fact_sales_invoice_line, fact_sales_order_line, fact_stock_movement, stg_customer, stg_item, stg_sales_invoice, stg_sales_invoice_item, stg_sales_order, stg_sales_order_item, stg_stock_ledger, stg_warehouse
SELECT table_name, key_columns, null_keys, duplicate_keys,
       CASE WHEN null_keys = 0 AND duplicate_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
SELECT 'stg_sales_invoice' AS table_name, 'invoice_id' AS key_columns,
       (SELECT count(*) FROM stg_sales_invoice WHERE invoice_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_sales_invoice WHERE invoice_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT invoice_id FROM stg_sales_invoice WHERE invoice_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_sales_invoice_item' AS table_name, 'item_id' AS key_columns,
       (SELECT count(*) FROM stg_sales_invoice_item WHERE item_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_sales_invoice_item WHERE item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_id FROM stg_sales_invoice_item WHERE item_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_sales_order' AS table_name, 'order_id' AS key_columns,
       (SELECT count(*) FROM stg_sales_order WHERE order_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_sales_order WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM stg_sales_order WHERE order_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_sales_order_item' AS table_name, 'item_id' AS key_columns,
       (SELECT count(*) FROM stg_sales_order_item WHERE item_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_sales_order_item WHERE item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_id FROM stg_sales_order_item WHERE item_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_customer' AS table_name, 'customer_id' AS key_columns,
       (SELECT count(*) FROM stg_customer WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_customer WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM stg_customer WHERE customer_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_item' AS table_name, 'item_id' AS key_columns,
       (SELECT count(*) FROM stg_item WHERE item_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_item WHERE item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_id FROM stg_item WHERE item_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_warehouse' AS table_name, 'warehouse_id' AS key_columns,
       (SELECT count(*) FROM stg_warehouse WHERE warehouse_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_warehouse WHERE warehouse_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT warehouse_id FROM stg_warehouse WHERE warehouse_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'stg_stock_ledger' AS table_name, 'entry_id' AS key_columns,
       (SELECT count(*) FROM stg_stock_ledger WHERE entry_id IS NULL) AS null_keys,
       (SELECT count(*) FROM stg_stock_ledger WHERE entry_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT entry_id FROM stg_stock_ledger WHERE entry_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS key_columns,
       (SELECT count(*) FROM dim_customer WHERE customer_key IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_customer WHERE customer_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS key_columns,
       (SELECT count(*) FROM dim_customer WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_customer WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_item' AS table_name, 'item_key' AS key_columns,
       (SELECT count(*) FROM dim_item WHERE item_key IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_item WHERE item_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_key FROM dim_item WHERE item_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_item' AS table_name, 'item_code' AS key_columns,
       (SELECT count(*) FROM dim_item WHERE item_code IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_item WHERE item_code IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_code FROM dim_item WHERE item_code IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_warehouse' AS table_name, 'warehouse_key' AS key_columns,
       (SELECT count(*) FROM dim_warehouse WHERE warehouse_key IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_warehouse WHERE warehouse_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT warehouse_key FROM dim_warehouse WHERE warehouse_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'dim_warehouse' AS table_name, 'warehouse_id' AS key_columns,
       (SELECT count(*) FROM dim_warehouse WHERE warehouse_id IS NULL) AS null_keys,
       (SELECT count(*) FROM dim_warehouse WHERE warehouse_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT warehouse_id FROM dim_warehouse WHERE warehouse_id IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'fact_sales_order_line' AS table_name, 'fact_key' AS key_columns,
       (SELECT count(*) FROM fact_sales_order_line WHERE fact_key IS NULL) AS null_keys,
       (SELECT count(*) FROM fact_sales_order_line WHERE fact_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT fact_key FROM fact_sales_order_line WHERE fact_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'fact_sales_invoice_line' AS table_name, 'fact_key' AS key_columns,
       (SELECT count(*) FROM fact_sales_invoice_line WHERE fact_key IS NULL) AS null_keys,
       (SELECT count(*) FROM fact_sales_invoice_line WHERE fact_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT fact_key FROM fact_sales_invoice_line WHERE fact_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'fact_stock_movement' AS table_name, 'fact_key' AS key_columns,
       (SELECT count(*) FROM fact_stock_movement WHERE fact_key IS NULL) AS null_keys,
       (SELECT count(*) FROM fact_stock_movement WHERE fact_key IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT fact_key FROM fact_stock_movement WHERE fact_key IS NOT NULL)) AS duplicate_keys
UNION ALL
SELECT 'fact_material_shortage' AS table_name, 'item_code,warehouse' AS key_columns,
       (SELECT count(*) FROM fact_material_shortage WHERE item_code IS NULL OR warehouse IS NULL) AS null_keys,
       (SELECT count(*) FROM fact_material_shortage WHERE item_code IS NOT NULL AND warehouse IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT item_code, warehouse FROM fact_material_shortage WHERE item_code IS NOT NULL AND warehouse IS NOT NULL)) AS duplicate_keys) t
