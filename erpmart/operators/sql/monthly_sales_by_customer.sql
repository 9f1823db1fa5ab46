-- needs: fact_sales_order_line, dim_customer, dim_date
SELECT c.customer_name, d.month_name, CAST(sum(f.qty) AS DECIMAL(28, 6)) AS total_qty, CAST(sum(f.net_amount) AS DECIMAL(28, 6)) AS total_value
FROM fact_sales_order_line f JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_id = d.date_id
GROUP BY c.customer_name, d.month_name
