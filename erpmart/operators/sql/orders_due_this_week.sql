-- needs: fact_sales_order_readiness
SELECT order_id, customer_name, expected_delivery_date, qty_ordered FROM fact_sales_order_readiness WHERE fulfillment_status = 'Due This Week'
