-- needs: fact_material_shortage
SELECT 'Items in Critical Stock' AS report, count(*) AS count,
       CAST(count_if(stock_status = 'Negative') AS BIGINT) AS negative_stock,
       CAST(count_if(stock_status = 'Zero Stock') AS BIGINT) AS zero_stock
FROM fact_material_shortage WHERE is_shortfall
