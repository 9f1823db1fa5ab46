-- needs: fact_material_shortage
SELECT warehouse, count(*) AS shortage_count, CAST(sum(current_qty) AS DECIMAL(28, 6)) AS total_shortage_qty
FROM fact_material_shortage WHERE is_shortfall GROUP BY warehouse
