-- needs: fact_stock_movement
SELECT date_id, CAST(coalesce(sum(CASE WHEN movement_type = 'IN' THEN actual_qty END), 0) AS DECIMAL(28, 6)) AS qty_in,
       CAST(coalesce(sum(CASE WHEN movement_type = 'OUT' THEN actual_qty END), 0) AS DECIMAL(28, 6)) AS qty_out
FROM fact_stock_movement GROUP BY date_id
