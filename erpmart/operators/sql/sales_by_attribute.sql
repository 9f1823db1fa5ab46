-- needs: fact_sales_invoice_line, dim_item, dim_item_attribute
SELECT a.attribute_value AS color, CAST(sum(f.qty) AS DECIMAL(28, 6)) AS qty_sold, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue
FROM fact_sales_invoice_line f JOIN dim_item i ON f.item_key = i.item_key
JOIN dim_item_attribute a ON a.item_code = i.item_code AND a.attribute = 'COLOUR'
GROUP BY a.attribute_value
