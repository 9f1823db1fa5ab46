-- needs: fact_sales_invoice_line, dim_customer, dim_item, dim_date
SELECT c.territory, i.item_group, d.year, d.month,
       CAST(sum(CASE WHEN NOT f.is_return THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS revenue_sales,
       CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net,
       CAST(sum(CASE WHEN NOT f.is_return THEN f.qty END) AS DECIMAL(28, 6)) AS qty_sold, count(DISTINCT f.invoice_id) AS invoices
FROM fact_sales_invoice_line f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_date d ON f.invoice_date_id = d.date_id
GROUP BY c.territory, i.item_group, d.year, d.month
