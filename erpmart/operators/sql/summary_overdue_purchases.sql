-- needs: fact_purchase_readiness
SELECT 'Overdue Purchase Orders' AS report, count(*) AS po_lines_overdue,
       count(DISTINCT po_id) AS distinct_pos_overdue, CAST(sum(pending_qty) AS DECIMAL(29, 6)) AS total_pending_qty,
       CASE WHEN count(*) > 0 THEN CAST(((2 * 10 * CAST(sum(days_pending) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) END AS avg_days_pending,
       max(days_pending) AS max_days_pending
FROM fact_purchase_readiness WHERE is_overdue
