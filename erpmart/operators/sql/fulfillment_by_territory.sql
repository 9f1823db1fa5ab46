-- needs: fact_sales_order_readiness
SELECT territory, count(*) AS order_count, CAST(count_if(is_overdue) AS BIGINT) AS overdue_count,
       CAST(((2 * 1000 * CAST(count_if(is_overdue) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) AS overdue_pct
FROM fact_sales_order_readiness WHERE order_status <> 'Closed' GROUP BY territory
