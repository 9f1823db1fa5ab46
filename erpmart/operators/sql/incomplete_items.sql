-- needs: fact_item_master_readiness
SELECT item_code, item_name, readiness_status, sales_readiness_score, stock_readiness_score
FROM fact_item_master_readiness WHERE readiness_status = 'INCOMPLETE'
