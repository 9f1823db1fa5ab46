-- needs: fact_sales_invoice_line, dim_date
SELECT d.year, d.month, f.territory, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net,
       CAST(sum(CASE WHEN NOT f.is_return THEN f.qty END) AS DECIMAL(28, 6)) AS qty_sold, count(DISTINCT f.invoice_id) AS invoices
FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id GROUP BY d.year, d.month, f.territory
