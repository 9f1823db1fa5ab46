-- needs: fact_material_shortage, fact_sales_order_readiness, fact_item_master_readiness, fact_work_order_readiness, fact_purchase_readiness
SELECT check_name, issue_count, CASE WHEN issue_count = 0 THEN 'PASS' WHEN orphan THEN 'WARNING' ELSE 'FAIL' END AS status
FROM (
SELECT 'fact_material_shortage.null_item_code' AS check_name, CAST(count_if(coalesce(item_code IS NULL, false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_material_shortage
UNION ALL
SELECT 'fact_material_shortage.orphan_item' AS check_name, CAST(count_if(coalesce(item_key = -1 AND item_code IS NOT NULL, false)) AS BIGINT) AS issue_count, true AS orphan FROM fact_material_shortage
UNION ALL
SELECT 'fact_material_shortage.shortfall_mismatch' AS check_name, CAST(count_if(coalesce(is_shortfall <> (current_qty <= 0), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_material_shortage
UNION ALL
SELECT 'fact_sales_order_readiness.null_order_id' AS check_name, CAST(count_if(coalesce(order_id IS NULL, false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_sales_order_readiness
UNION ALL
SELECT 'fact_sales_order_readiness.orphan_customer' AS check_name, CAST(count_if(coalesce(customer_key = -1 AND customer IS NOT NULL, false)) AS BIGINT) AS issue_count, true AS orphan FROM fact_sales_order_readiness
UNION ALL
SELECT 'fact_sales_order_readiness.overdue_mismatch' AS check_name, CAST(count_if(coalesce(is_overdue <> (days_past_due > 0), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_sales_order_readiness
UNION ALL
SELECT 'fact_item_master_readiness.null_item_code' AS check_name, CAST(count_if(coalesce(item_code IS NULL, false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_item_master_readiness
UNION ALL
SELECT 'fact_item_master_readiness.invalid_status' AS check_name, CAST(count_if(coalesce(coalesce(readiness_status NOT IN ('COMPLETE', 'INCOMPLETE'), true), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_item_master_readiness
UNION ALL
SELECT 'fact_item_master_readiness.score_out_of_range' AS check_name, CAST(count_if(coalesce(coalesce(sales_readiness_score < 0 OR sales_readiness_score > 100, false) OR coalesce(stock_readiness_score < 0 OR stock_readiness_score > 100, false) OR coalesce(purchase_readiness_score < 0 OR purchase_readiness_score > 100, false), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_item_master_readiness
UNION ALL
SELECT 'fact_work_order_readiness.null_work_order_id' AS check_name, CAST(count_if(coalesce(work_order_id IS NULL, false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_work_order_readiness
UNION ALL
SELECT 'fact_work_order_readiness.orphan_item' AS check_name, CAST(count_if(coalesce(item_key = -1 AND item_code IS NOT NULL, false)) AS BIGINT) AS issue_count, true AS orphan FROM fact_work_order_readiness
UNION ALL
SELECT 'fact_work_order_readiness.overdue_mismatch' AS check_name, CAST(count_if(coalesce(is_overdue <> (days_overdue > 0), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_work_order_readiness
UNION ALL
SELECT 'fact_purchase_readiness.null_po_id' AS check_name, CAST(count_if(coalesce(po_id IS NULL, false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_purchase_readiness
UNION ALL
SELECT 'fact_purchase_readiness.orphan_item' AS check_name, CAST(count_if(coalesce(item_key = -1 AND item_code IS NOT NULL, false)) AS BIGINT) AS issue_count, true AS orphan FROM fact_purchase_readiness
UNION ALL
SELECT 'fact_purchase_readiness.invalid_fulfillment_status' AS check_name, CAST(count_if(coalesce(coalesce(fulfillment_status NOT IN ('RECEIVED', 'OVERDUE', 'PARTIALLY_RECEIVED', 'PENDING_RECEIPT', 'UNKNOWN'), true), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_purchase_readiness
UNION ALL
SELECT 'fact_purchase_readiness.overdue_mismatch' AS check_name, CAST(count_if(coalesce(is_overdue <> (days_pending > 0), false)) AS BIGINT) AS issue_count, false AS orphan FROM fact_purchase_readiness) t
