-- needs: fact_sales_invoice_line, dim_item
SELECT CASE WHEN GROUPING(item_group, brand, item_code) = 0 THEN 'item' WHEN GROUPING(item_group, brand, item_code) = 1 THEN 'brand' WHEN GROUPING(item_group, brand, item_code) = 3 THEN 'item_group' ELSE 'total' END AS level, item_group, brand, item_code, CAST(sum(signed_net_amount) AS DECIMAL(28, 6)) AS revenue_net, CAST(sum(qty) AS DECIMAL(28, 6)) AS qty
FROM (SELECT i.item_group, i.brand, i.item_code, f.signed_net_amount, f.qty FROM fact_sales_invoice_line f LEFT JOIN dim_item i ON f.item_key = i.item_key) x
GROUP BY GROUPING SETS ((item_group, brand, item_code), (item_group, brand), (item_group), ())
