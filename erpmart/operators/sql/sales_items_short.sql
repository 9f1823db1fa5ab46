-- needs: fact_material_shortage
SELECT item_code, item_name, count(DISTINCT warehouse) AS warehouses_short
FROM fact_material_shortage WHERE is_stock AND is_sales AND is_shortfall GROUP BY item_code, item_name
