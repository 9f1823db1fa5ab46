-- needs: fact_sales_order_readiness
SELECT order_id, customer_name, expected_delivery_date, days_past_due, grand_total FROM fact_sales_order_readiness WHERE is_overdue
