-- needs: fact_work_order_readiness
SELECT work_order_id, item_code, planned_end_date, days_overdue, completion_pct
FROM fact_work_order_readiness WHERE is_overdue AND production_status IN ('Not Started', 'In Progress')
