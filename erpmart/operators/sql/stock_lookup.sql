-- needs: fact_stock_movement, dim_item, dim_warehouse
SELECT i.item_code, w.warehouse_id, f.entry_id, f.qty_after_transaction
FROM fact_stock_movement f JOIN dim_item i ON f.item_key = i.item_key JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key
WHERE i.item_code = 'ITM-00-000001'
  AND w.warehouse_id = (SELECT min(w2.warehouse_id) FROM fact_stock_movement f2
                        JOIN dim_item i2 ON f2.item_key = i2.item_key
                        JOIN dim_warehouse w2 ON f2.warehouse_key = w2.warehouse_key
                        WHERE i2.item_code = 'ITM-00-000001')
ORDER BY f.date_id DESC NULLS FIRST, f.entry_id DESC LIMIT 1
