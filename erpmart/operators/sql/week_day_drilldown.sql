-- needs: fact_sales_invoice_line, dim_date
SELECT CASE grouping(d.month, d.week_of_year, d.full_date) WHEN 0 THEN 'day' WHEN 1 THEN 'week' WHEN 3 THEN 'month' ELSE 'year' END AS level,
       d.year, d.month, d.week_of_year, d.full_date, sum(f.signed_net_amount) AS revenue_net, sum(f.qty) AS qty
FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id
GROUP BY GROUPING SETS ((d.year), (d.year, d.month), (d.year, d.month, d.week_of_year), (d.year, d.month, d.week_of_year, d.full_date))
