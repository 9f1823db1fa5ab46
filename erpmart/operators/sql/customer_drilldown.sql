-- needs: fact_sales_invoice_line, dim_customer
SELECT CASE WHEN GROUPING(territory, customer_group, customer_id) = 0 THEN 'customer' WHEN GROUPING(territory, customer_group, customer_id) = 1 THEN 'customer_group' WHEN GROUPING(territory, customer_group, customer_id) = 3 THEN 'territory' ELSE 'total' END AS level, territory, customer_group, customer_id, CAST(sum(signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net, count(DISTINCT invoice_id) AS invoices
FROM (SELECT c.territory, c.customer_group, c.customer_id, f.signed_net_amount, f.invoice_id FROM fact_sales_invoice_line f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key) x
GROUP BY GROUPING SETS ((territory, customer_group, customer_id), (territory, customer_group), (territory), ())
