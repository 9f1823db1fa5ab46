-- needs: fact_work_order_readiness
SELECT work_order_id, item_code, planned_qty, produced_qty, job_card_count, planned_end_date
FROM fact_work_order_readiness WHERE NOT has_job_cards AND production_status <> 'Completed'
