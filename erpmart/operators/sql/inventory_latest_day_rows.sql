-- needs: fact_stock_movement
SELECT entry_id, item_key, warehouse_key, date_id, qty_after_transaction
FROM fact_stock_movement
WHERE item_key IS NOT NULL AND warehouse_key IS NOT NULL AND date_id IS NOT NULL
  AND (item_key, warehouse_key, date_id) IN (SELECT item_key, warehouse_key, max(date_id) FROM fact_stock_movement
                                             WHERE item_key IS NOT NULL AND warehouse_key IS NOT NULL
                                             GROUP BY item_key, warehouse_key)
