-- needs: fact_work_order_readiness
SELECT 'Work Orders Missing Job Cards' AS report, count(*) AS wo_missing_jc,
       CAST(count_if(is_overdue) AS BIGINT) AS wo_missing_jc_overdue,
       CAST(count_if(production_status IN ('Not Started', 'In Progress')) AS BIGINT) AS wo_in_progress_no_jc
FROM fact_work_order_readiness WHERE NOT has_job_cards
