-- needs: fact_sales_order_line, dim_customer, dim_item, dim_warehouse
SELECT f.fact_key, f.order_id, f.order_date, c.customer_name, i.item_name, w.warehouse_name, f.qty, f.net_amount, f.status
FROM fact_sales_order_line f LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_item i ON f.item_key = i.item_key LEFT JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key
