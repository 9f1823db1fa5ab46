-- needs: fact_sales_invoice_line, dim_date
SELECT d.year, d.month, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue
FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id GROUP BY d.year, d.month
