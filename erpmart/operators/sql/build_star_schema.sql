-- needs: dim_customer, dim_item, dim_item_attribute, dim_warehouse, fact_sales_order_line, fact_sales_invoice_line, fact_stock_movement, dim_date
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL
SELECT 'dim_item' AS table_name, count(*) AS row_count FROM dim_item
UNION ALL
SELECT 'dim_item_attribute' AS table_name, count(*) AS row_count FROM dim_item_attribute
UNION ALL
SELECT 'dim_warehouse' AS table_name, count(*) AS row_count FROM dim_warehouse
UNION ALL
SELECT 'fact_sales_order_line' AS table_name, count(*) AS row_count FROM fact_sales_order_line
UNION ALL
SELECT 'fact_sales_invoice_line' AS table_name, count(*) AS row_count FROM fact_sales_invoice_line
UNION ALL
SELECT 'fact_stock_movement' AS table_name, count(*) AS row_count FROM fact_stock_movement
