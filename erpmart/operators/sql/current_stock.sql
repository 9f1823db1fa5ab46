-- needs: fact_stock_movement, dim_item, dim_warehouse
SELECT l.item_key, l.warehouse_key, i.item_name, w.warehouse_name, l.qty_after_transaction AS current_qty
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_key, warehouse_key ORDER BY date_id DESC NULLS FIRST, entry_id DESC) AS rn
      FROM fact_stock_movement) l
JOIN dim_item i ON l.item_key = i.item_key JOIN dim_warehouse w ON l.warehouse_key = w.warehouse_key
WHERE l.rn = 1
