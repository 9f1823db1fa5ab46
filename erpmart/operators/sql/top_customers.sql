-- needs: fact_sales_invoice_line, dim_customer
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS LAST, customer_group ASC NULLS LAST) AS INTEGER) AS rank,
       customer_name, customer_group, revenue
FROM (SELECT c.customer_name, c.customer_group, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue
      FROM fact_sales_invoice_line f JOIN dim_customer c ON f.customer_key = c.customer_key
      WHERE NOT f.is_return GROUP BY c.customer_name, c.customer_group) g
ORDER BY rank LIMIT 10
