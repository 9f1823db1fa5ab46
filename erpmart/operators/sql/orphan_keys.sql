-- needs: fact_sales_order_line, fact_sales_invoice_line, fact_stock_movement, dim_customer, dim_item, dim_warehouse, dim_date
SELECT 'fact_sales_order_line' AS fact_table, 'customer_key' AS key_column, count(DISTINCT customer_key) AS orphan_count FROM fact_sales_order_line WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL
SELECT 'fact_sales_order_line' AS fact_table, 'item_key' AS key_column, count(DISTINCT item_key) AS orphan_count FROM fact_sales_order_line WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM dim_item)
UNION ALL
SELECT 'fact_sales_order_line' AS fact_table, 'warehouse_key' AS key_column, count(DISTINCT warehouse_key) AS orphan_count FROM fact_sales_order_line WHERE warehouse_key IS NOT NULL AND warehouse_key NOT IN (SELECT warehouse_key FROM dim_warehouse)
UNION ALL
SELECT 'fact_sales_order_line' AS fact_table, 'order_date_id' AS key_column, count(DISTINCT order_date_id) AS orphan_count FROM fact_sales_order_line WHERE order_date_id IS NOT NULL AND order_date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL
SELECT 'fact_sales_invoice_line' AS fact_table, 'customer_key' AS key_column, count(DISTINCT customer_key) AS orphan_count FROM fact_sales_invoice_line WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL
SELECT 'fact_sales_invoice_line' AS fact_table, 'item_key' AS key_column, count(DISTINCT item_key) AS orphan_count FROM fact_sales_invoice_line WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM dim_item)
UNION ALL
SELECT 'fact_sales_invoice_line' AS fact_table, 'warehouse_key' AS key_column, count(DISTINCT warehouse_key) AS orphan_count FROM fact_sales_invoice_line WHERE warehouse_key IS NOT NULL AND warehouse_key NOT IN (SELECT warehouse_key FROM dim_warehouse)
UNION ALL
SELECT 'fact_sales_invoice_line' AS fact_table, 'invoice_date_id' AS key_column, count(DISTINCT invoice_date_id) AS orphan_count FROM fact_sales_invoice_line WHERE invoice_date_id IS NOT NULL AND invoice_date_id NOT IN (SELECT date_id FROM dim_date)
UNION ALL
SELECT 'fact_stock_movement' AS fact_table, 'item_key' AS key_column, count(DISTINCT item_key) AS orphan_count FROM fact_stock_movement WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_key FROM dim_item)
UNION ALL
SELECT 'fact_stock_movement' AS fact_table, 'warehouse_key' AS key_column, count(DISTINCT warehouse_key) AS orphan_count FROM fact_stock_movement WHERE warehouse_key IS NOT NULL AND warehouse_key NOT IN (SELECT warehouse_key FROM dim_warehouse)
UNION ALL
SELECT 'fact_stock_movement' AS fact_table, 'date_id' AS key_column, count(DISTINCT date_id) AS orphan_count FROM fact_stock_movement WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)
