-- needs: fact_stock_movement, dim_item, dim_warehouse, dim_date
SELECT f.fact_key, f.entry_id, i.item_name, w.warehouse_name, d.full_date, f.movement_type, f.actual_qty, f.valuation_rate, f.stock_value_difference
FROM fact_stock_movement f LEFT JOIN dim_item i ON f.item_key = i.item_key
LEFT JOIN dim_warehouse w ON f.warehouse_key = w.warehouse_key LEFT JOIN dim_date d ON f.date_id = d.date_id
ORDER BY f.fact_key LIMIT 10
