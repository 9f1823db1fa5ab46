-- needs: fact_sales_invoice_line
SELECT revenue_sales, revenue_returns, revenue_net, qty_sold, invoiced_qty, invoices, customers,
       customers AS active_customers,
       CAST(revenue_sales AS DOUBLE) / nullif(invoices, 0) AS aov,
       CAST(revenue_net AS DOUBLE) / nullif(invoices, 0) AS revenue_per_invoice,
       CAST(revenue_net AS DOUBLE) / nullif(customers, 0) AS revenue_per_customer,
       avg_transaction_value
FROM (SELECT CAST(sum(CASE WHEN NOT is_return THEN signed_net_amount END) AS DECIMAL(28, 6)) AS revenue_sales,
             CAST(sum(CASE WHEN is_return THEN signed_net_amount END) AS DECIMAL(28, 6)) AS revenue_returns,
             CAST(sum(signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net,
             CAST(sum(CASE WHEN NOT is_return THEN qty END) AS DECIMAL(28, 6)) AS qty_sold,
             CAST(sum(qty) AS DECIMAL(28, 6)) AS invoiced_qty,
             count(DISTINCT invoice_id) AS invoices,
             count(DISTINCT coalesce(customer_key, -1)) AS customers,
             avg(CAST(signed_net_amount AS DOUBLE)) AS avg_transaction_value
      FROM fact_sales_invoice_line) m
