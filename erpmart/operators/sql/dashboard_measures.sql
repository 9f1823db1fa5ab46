-- needs: fact_sales_invoice_line, fact_sales_order_line, fact_stock_movement, dim_customer, dim_item, dim_item_attribute, dim_warehouse, dim_date
SELECT area, dimension, member, measure, CAST(value AS DECIMAL(28, 6)) AS value FROM (
    SELECT 'sales' AS area, dimension, member, unnest(['revenue_net', 'qty_sold', 'invoices']) AS measure,
           unnest([CAST(sum(signed_net_amount) AS DECIMAL(38, 6)), CAST(sum(CASE WHEN NOT is_return THEN qty END) AS DECIMAL(38, 6)), CAST(count(DISTINCT invoice_id) AS DECIMAL(38, 6))]) AS value
    FROM (
        SELECT f.*, unnest([
        {'dimension': 'customer_group', 'member': c.customer_group},
        {'dimension': 'territory', 'member': c.territory},
        {'dimension': 'item_group', 'member': i.item_group},
        {'dimension': 'brand', 'member': i.brand},
        {'dimension': 'warehouse_name', 'member': w.warehouse_name},
        {'dimension': 'month', 'member': strftime(d.full_date, '%Y-%m')}
        ], recursive := true)
        FROM fact_sales_invoice_line f LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_item i USING (item_key)
        LEFT JOIN dim_warehouse w USING (warehouse_key) LEFT JOIN dim_date d ON d.date_id = f.invoice_date_id
        UNION ALL
        SELECT f.*, a.dimension, a.member
        FROM fact_sales_invoice_line f JOIN (
            SELECT DISTINCT i.item_key, 'attribute:' || v.attribute AS dimension, v.attribute_value AS member
            FROM dim_item_attribute v JOIN dim_item i USING (item_code) WHERE v.attribute IS NOT NULL
        ) a USING (item_key)
    ) GROUP BY dimension, member
    UNION ALL
    SELECT 'orders' AS area, dimension, member, unnest(['order_value', 'order_qty', 'orders']) AS measure,
           unnest([CAST(sum(net_amount) AS DECIMAL(38, 6)), CAST(sum(qty) AS DECIMAL(38, 6)), CAST(count(DISTINCT order_id) AS DECIMAL(38, 6))]) AS value
    FROM (
        SELECT f.*, unnest([
        {'dimension': 'customer_group', 'member': c.customer_group},
        {'dimension': 'territory', 'member': c.territory},
        {'dimension': 'item_group', 'member': i.item_group},
        {'dimension': 'brand', 'member': i.brand},
        {'dimension': 'warehouse_name', 'member': w.warehouse_name},
        {'dimension': 'month', 'member': strftime(d.full_date, '%Y-%m')}
        ], recursive := true)
        FROM fact_sales_order_line f LEFT JOIN dim_customer c USING (customer_key) LEFT JOIN dim_item i USING (item_key)
        LEFT JOIN dim_warehouse w USING (warehouse_key) LEFT JOIN dim_date d ON d.date_id = f.order_date_id
        UNION ALL
        SELECT f.*, a.dimension, a.member
        FROM fact_sales_order_line f JOIN (
            SELECT DISTINCT i.item_key, 'attribute:' || v.attribute AS dimension, v.attribute_value AS member
            FROM dim_item_attribute v JOIN dim_item i USING (item_code) WHERE v.attribute IS NOT NULL
        ) a USING (item_key)
    ) GROUP BY dimension, member
    UNION ALL
    SELECT 'stock' AS area, dimension, member, unnest(['inbound_qty', 'outbound_qty', 'inventory_value_change']) AS measure,
           unnest([CAST(sum(CASE WHEN movement_type = 'IN' THEN actual_qty END) AS DECIMAL(38, 6)), CAST(sum(CASE WHEN movement_type = 'OUT' THEN actual_qty END) AS DECIMAL(38, 6)), CAST(sum(stock_value_difference) AS DECIMAL(38, 6))]) AS value
    FROM (
        SELECT f.*, unnest([
        {'dimension': 'item_group', 'member': i.item_group},
        {'dimension': 'brand', 'member': i.brand},
        {'dimension': 'warehouse_name', 'member': w.warehouse_name},
        {'dimension': 'month', 'member': strftime(d.full_date, '%Y-%m')}
        ], recursive := true)
        FROM fact_stock_movement f LEFT JOIN dim_item i USING (item_key)
        LEFT JOIN dim_warehouse w USING (warehouse_key) LEFT JOIN dim_date d ON d.date_id = f.date_id
        UNION ALL
        SELECT f.*, a.dimension, a.member
        FROM fact_stock_movement f JOIN (
            SELECT DISTINCT i.item_key, 'attribute:' || v.attribute AS dimension, v.attribute_value AS member
            FROM dim_item_attribute v JOIN dim_item i USING (item_code) WHERE v.attribute IS NOT NULL
        ) a USING (item_key)
    ) GROUP BY dimension, member
)
