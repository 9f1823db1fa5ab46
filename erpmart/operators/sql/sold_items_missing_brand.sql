-- needs: fact_item_master_readiness
SELECT item_code, item_name, sales_readiness_score
FROM fact_item_master_readiness WHERE is_sales AND NOT has_brand AND has_recent_sales_activity
