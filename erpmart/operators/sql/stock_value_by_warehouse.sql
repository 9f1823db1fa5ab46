-- needs: fact_stock_movement
SELECT warehouse_key, CAST(sum(stock_value) AS DECIMAL(28, 6)) AS stock_value
FROM fact_stock_movement WHERE date_id = (SELECT max(date_id) FROM fact_stock_movement) GROUP BY warehouse_key
