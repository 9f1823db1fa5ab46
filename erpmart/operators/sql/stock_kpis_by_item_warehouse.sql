-- needs: fact_stock_movement
SELECT g.item_key, g.warehouse_key, g.current_stock_qty, g.stock_value, g.inbound_qty, g.outbound_qty,
       CAST(g.outbound_qty AS DOUBLE) / nullif(g.mean_balance, 0) AS stock_turnover, g.inventory_value_change
FROM (SELECT f.item_key, f.warehouse_key,
             max(CASE WHEN f.date_id = l.last_date THEN f.qty_after_transaction END) AS current_stock_qty,
             max(CASE WHEN f.date_id = l.last_date THEN f.stock_value END) AS stock_value,
             CAST(sum(CASE WHEN f.movement_type = 'IN' THEN f.actual_qty END) AS DECIMAL(28, 6)) AS inbound_qty,
             CAST(sum(CASE WHEN f.movement_type = 'OUT' THEN f.actual_qty END) AS DECIMAL(28, 6)) AS outbound_qty,
             avg(CAST(f.qty_after_transaction AS DOUBLE)) AS mean_balance,
             CAST(sum(f.stock_value_difference) AS DECIMAL(28, 6)) AS inventory_value_change
      FROM fact_stock_movement f
      JOIN (SELECT item_key, warehouse_key, max(date_id) AS last_date FROM fact_stock_movement GROUP BY item_key, warehouse_key) l
        ON f.item_key IS NOT DISTINCT FROM l.item_key AND f.warehouse_key IS NOT DISTINCT FROM l.warehouse_key
      GROUP BY f.item_key, f.warehouse_key) g
