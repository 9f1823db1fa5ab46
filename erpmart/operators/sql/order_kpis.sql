-- needs: fact_sales_order_line
SELECT CAST(sum(net_amount) AS DECIMAL(28, 6)) AS order_value, CAST(sum(qty) AS DECIMAL(28, 6)) AS order_qty, count(DISTINCT order_id) AS orders,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS items_per_order,
       avg(CAST(net_amount AS DOUBLE) / nullif(CAST(qty AS DOUBLE), 0)) AS avg_unit_price
FROM fact_sales_order_line
