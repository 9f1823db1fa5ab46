-- needs: fact_sales_invoice_line, dim_date
SELECT CASE WHEN GROUPING(fiscal_year, quarter, month) = 0 THEN 'month' WHEN GROUPING(fiscal_year, quarter, month) = 1 THEN 'quarter' WHEN GROUPING(fiscal_year, quarter, month) = 3 THEN 'fiscal_year' ELSE 'total' END AS level, fiscal_year, quarter, month, CAST(sum(signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net, CAST(sum(qty) AS DECIMAL(28, 6)) AS qty
FROM (SELECT d.fiscal_year, d.quarter, d.month, f.signed_net_amount, f.qty FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id) x
GROUP BY GROUPING SETS ((fiscal_year, quarter, month), (fiscal_year, quarter), (fiscal_year), ())
