-- needs: fact_sales_invoice_line, dim_customer, dim_item, dim_warehouse
SELECT f.fact_key, f.invoice_id, f.invoice_date, c.customer_name, i.item_name, w.warehouse_name, f.qty, f.net_amount, f.signed_net_amount, f.is_return
FROM fact_sales_invoice_line f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key
WHERE f.territory = 'Germany' AND f.invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
