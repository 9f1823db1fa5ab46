-- needs: fact_stock_movement, dim_item, dim_warehouse
SELECT f.entry_id, f.transaction_date, i.item_name, w.warehouse_name, f.voucher_type, f.voucher_no, f.movement_type, f.actual_qty
FROM fact_stock_movement f LEFT JOIN dim_item i ON f.item_key = i.item_key LEFT JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key
