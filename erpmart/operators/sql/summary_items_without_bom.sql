-- needs: fact_item_master_readiness
SELECT 'Items Without Active BOM' AS report, count(*) AS items_without_bom,
       CAST(count_if(is_stock_item) AS BIGINT) AS stock_items_without_bom,
       CAST(count_if(has_recent_sales_activity) AS BIGINT) AS with_recent_sales
FROM fact_item_master_readiness WHERE NOT has_active_bom AND (is_stock_item OR has_recent_sales_activity)
