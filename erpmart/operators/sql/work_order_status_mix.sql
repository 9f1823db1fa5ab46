-- needs: fact_work_order_readiness
SELECT production_status, count(*) AS wo_count,
       CASE WHEN count(completion_pct) > 0 THEN
         CAST(sign(sum(completion_pct)) * ((2 * abs(CAST(sum(completion_pct) * 10 AS HUGEINT)) + count(completion_pct))
              // (2 * count(completion_pct))) / 10.0 AS DECIMAL(18, 1)) END AS avg_completion,
       CAST(count_if(NOT has_job_cards) AS BIGINT) AS missing_job_cards
FROM fact_work_order_readiness GROUP BY production_status
