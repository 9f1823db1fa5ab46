-- needs: fact_sales_invoice_line, dim_customer, dim_item, dim_warehouse
SELECT 'Fact_Sales_Invoice - Customer FK Integrity' AS check_name, fk_count, dim_count,
       CASE WHEN fk_count <= dim_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT (SELECT count(DISTINCT customer_key) FROM fact_sales_invoice_line) AS fk_count, (SELECT count(*) FROM dim_customer) AS dim_count) t
UNION ALL
SELECT 'Fact_Sales_Invoice - Item FK Integrity' AS check_name, fk_count, dim_count,
       CASE WHEN fk_count <= dim_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT (SELECT count(DISTINCT item_key) FROM fact_sales_invoice_line) AS fk_count, (SELECT count(*) FROM dim_item) AS dim_count) t
UNION ALL
SELECT 'Fact_Sales_Invoice - Warehouse FK Integrity' AS check_name, fk_count, dim_count,
       CASE WHEN fk_count <= dim_count THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT (SELECT count(DISTINCT warehouse_key) FROM fact_sales_invoice_line) AS fk_count, (SELECT count(*) FROM dim_warehouse) AS dim_count) t
