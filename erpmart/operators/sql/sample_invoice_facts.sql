-- needs: fact_sales_invoice_line, dim_customer, dim_item, dim_warehouse, dim_date
SELECT f.fact_key, f.invoice_id, c.customer_name, i.item_name, w.warehouse_name, d.full_date, f.qty, f.net_amount, f.is_return
FROM fact_sales_invoice_line f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key LEFT JOIN dim_date d ON f.invoice_date_id = d.date_id
ORDER BY f.fact_key LIMIT 10
