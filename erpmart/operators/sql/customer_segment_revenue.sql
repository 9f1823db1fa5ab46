-- needs: fact_sales_invoice_line, dim_customer
SELECT c.customer_group, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue, count(DISTINCT f.customer_key) AS num_customers
FROM fact_sales_invoice_line f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE NOT f.is_return GROUP BY c.customer_group
