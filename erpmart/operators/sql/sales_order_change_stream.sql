-- needs: stg_sales_order
SELECT order_id, customer, transaction_date, delivery_date, status, net_total, modified FROM stg_sales_order
