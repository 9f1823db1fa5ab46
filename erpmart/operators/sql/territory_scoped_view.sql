-- needs: fact_sales_invoice_line, dim_customer
SELECT f.fact_key, f.invoice_id, f.invoice_date, f.customer_key, c.customer_name, c.territory AS customer_territory, f.net_amount, f.signed_net_amount
FROM fact_sales_invoice_line f JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE c.territory IN ('Germany', 'South India')
