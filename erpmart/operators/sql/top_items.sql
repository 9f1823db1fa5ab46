-- needs: fact_sales_invoice_line, dim_item
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, item_name ASC NULLS LAST, item_group ASC NULLS LAST) AS INTEGER) AS rank,
       item_name, item_group, qty_sold, revenue
FROM (SELECT i.item_name, i.item_group, CAST(sum(f.qty) AS DECIMAL(28, 6)) AS qty_sold, CAST(sum(f.signed_net_amount) AS DECIMAL(28, 6)) AS revenue
      FROM fact_sales_invoice_line f JOIN dim_item i ON f.item_key = i.item_key
      WHERE NOT f.is_return GROUP BY i.item_name, i.item_group) g
ORDER BY rank LIMIT 10
