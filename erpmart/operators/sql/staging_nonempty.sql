-- needs: stg_sales_invoice, stg_sales_order
SELECT check_name, count, CASE WHEN count > 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT 'Sales Invoices - Submitted Check' AS check_name, count(*) AS count FROM stg_sales_invoice
      UNION ALL SELECT 'Sales Orders - Submitted Check', count(*) FROM stg_sales_order) t
