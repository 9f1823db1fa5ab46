-- needs: fact_sales_order_readiness
SELECT 'Orders Past Due' AS report, count(*) AS total_overdue,
       CAST(sum(days_past_due) AS BIGINT) AS total_days_overdue,
       CASE WHEN count(*) > 0 THEN CAST(((2 * 10 * CAST(sum(days_past_due) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) END AS avg_days_overdue,
       max(days_past_due) AS max_days_overdue
FROM fact_sales_order_readiness WHERE is_overdue
