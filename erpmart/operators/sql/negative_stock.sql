-- needs: fact_material_shortage
SELECT item_code, item_name, warehouse, current_qty FROM fact_material_shortage WHERE stock_status = 'Negative'
