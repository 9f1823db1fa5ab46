-- needs: fact_sales_invoice_line, dim_item
SELECT i.item_group, CAST(sum(f.net_amount) AS DECIMAL(28, 6)) AS net_revenue, CAST(sum(f.qty) AS DECIMAL(28, 6)) AS qty_sold
FROM fact_sales_invoice_line f JOIN dim_item i ON f.item_key = i.item_key
WHERE NOT f.is_return GROUP BY i.item_group
