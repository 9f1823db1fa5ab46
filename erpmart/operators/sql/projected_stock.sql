-- needs: stg_item, fact_material_shortage, fact_purchase_readiness, stg_work_order, stg_work_order_item, fact_sales_order_line, dim_item
SELECT *, CAST(on_hand + on_order + requested + in_production - for_production - for_orders AS DECIMAL(28, 6)) AS projected_qty
FROM (SELECT s.item_code,
    CAST(coalesce((SELECT sum(current_qty) FROM fact_material_shortage f WHERE f.item_code = s.item_code), 0) AS DECIMAL(28, 6)) AS on_hand,
    CAST(coalesce((SELECT sum(pending_qty) FROM fact_purchase_readiness f WHERE f.item_code = s.item_code AND pending_qty > 0), 0) AS DECIMAL(28, 6)) AS on_order,
    CAST(coalesce((SELECT sum(open_qty) FROM (SELECT i.parent, i.item_code, i.warehouse, r.material_request_type, coalesce(i.qty, 0) - coalesce(i.ordered_qty, 0) AS open_qty
    FROM material_request_item i JOIN material_request r ON i.parent = r.name
    WHERE r.docstatus = 1 AND r.status NOT IN ('Stopped', 'Ordered', 'Received', 'Transferred', 'Issued')
      AND coalesce(i.qty, 0) > coalesce(i.ordered_qty, 0)) f WHERE f.item_code = s.item_code AND f.material_request_type = 'Purchase'), 0) AS DECIMAL(28, 6)) AS requested,
    CAST(coalesce((SELECT sum(greatest(coalesce(qty, 0) - coalesce(produced_qty, 0), 0)) FROM stg_work_order f
                   WHERE f.item_code = s.item_code AND f.status IN ('Not Started', 'In Process')), 0) AS DECIMAL(28, 6)) AS in_production,
    CAST(coalesce((SELECT sum(greatest(coalesce(m.required_qty, 0) - coalesce(m.consumed_qty, 0), 0)) FROM stg_work_order_item m
                   JOIN stg_work_order f ON m.work_order_id = f.work_order_id
                   WHERE m.item_code = s.item_code AND f.status IN ('Not Started', 'In Process')), 0) AS DECIMAL(28, 6)) AS for_production,
    CAST(coalesce((SELECT sum(f.qty) FROM fact_sales_order_line f JOIN dim_item d ON f.item_key = d.item_key
                   WHERE d.item_code = s.item_code AND f.status IN ('To Deliver', 'To Deliver and Bill')), 0) AS DECIMAL(28, 6)) AS for_orders
  FROM (SELECT DISTINCT item_code FROM stg_item WHERE is_stock) s)
