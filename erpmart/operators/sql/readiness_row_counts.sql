-- needs: fact_material_shortage, fact_sales_order_readiness, fact_item_master_readiness, fact_work_order_readiness, fact_purchase_readiness
SELECT 'fact_material_shortage row count' AS check_name, 'mart.fact_material_shortage' AS table_name, CAST(1 AS INTEGER) AS expected_min, count(*) AS actual_count, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM fact_material_shortage
UNION ALL
SELECT 'fact_sales_order_readiness row count' AS check_name, 'mart.fact_sales_order_readiness' AS table_name, CAST(1 AS INTEGER) AS expected_min, count(*) AS actual_count, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM fact_sales_order_readiness
UNION ALL
SELECT 'fact_item_master_readiness row count' AS check_name, 'mart.fact_item_master_readiness' AS table_name, CAST(1 AS INTEGER) AS expected_min, count(*) AS actual_count, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM fact_item_master_readiness
UNION ALL
SELECT 'fact_work_order_readiness row count' AS check_name, 'mart.fact_work_order_readiness' AS table_name, CAST(0 AS INTEGER) AS expected_min, count(*) AS actual_count, CASE WHEN count(*) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM fact_work_order_readiness
UNION ALL
SELECT 'fact_purchase_readiness row count' AS check_name, 'mart.fact_purchase_readiness' AS table_name, CAST(0 AS INTEGER) AS expected_min, count(*) AS actual_count, CASE WHEN count(*) >= 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM fact_purchase_readiness
