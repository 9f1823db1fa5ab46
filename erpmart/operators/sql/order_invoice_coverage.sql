-- needs: stg_sales_order, stg_sales_order_item, stg_sales_invoice, stg_sales_invoice_item
SELECT o.order_id, o.customer_name, o.status, CAST(sum(l.qty) AS DECIMAL(28, 6)) AS ordered_qty,
       CAST(sum(l.invoiced) AS DECIMAL(28, 6)) AS invoiced_qty, CAST(sum(greatest(l.qty - l.invoiced, 0)) AS DECIMAL(28, 6)) AS open_qty,
       sum(CASE WHEN l.qty = 0 THEN 0 ELSE l.net::DOUBLE * greatest(l.qty - l.invoiced, 0)::DOUBLE / l.qty::DOUBLE END) AS open_value
FROM stg_sales_order o
JOIN (SELECT i.order_id, coalesce(i.qty, 0) AS qty, coalesce(i.net_amount, 0) AS net,
             coalesce((SELECT sum(b.qty) FROM stg_sales_invoice_item b JOIN stg_sales_invoice h ON b.invoice_id = h.invoice_id
                       WHERE NOT h.is_return AND b.so_detail = i.item_id), 0) AS invoiced
      FROM stg_sales_order_item i) l ON l.order_id = o.order_id
GROUP BY o.order_id, o.customer_name, o.status
