-- needs: stg_stock_ledger
SELECT o.item_code, o.warehouse, o.open_qty, o.requests, l.qty_after_transaction AS current_qty,
       CAST(greatest(o.open_qty - coalesce(l.qty_after_transaction, 0), 0) AS DECIMAL(28, 6)) AS shortfall_qty
FROM (SELECT item_code, warehouse, CAST(sum(open_qty) AS DECIMAL(28, 6)) AS open_qty, count(DISTINCT parent) AS requests
      FROM (SELECT i.parent, i.item_code, i.warehouse, r.material_request_type, coalesce(i.qty, 0) - coalesce(i.ordered_qty, 0) AS open_qty
    FROM material_request_item i JOIN material_request r ON i.parent = r.name
    WHERE r.docstatus = 1 AND r.status NOT IN ('Stopped', 'Ordered', 'Received', 'Transferred', 'Issued')
      AND coalesce(i.qty, 0) > coalesce(i.ordered_qty, 0)) GROUP BY item_code, warehouse) o
LEFT JOIN (SELECT item_code, warehouse, stock_value, qty_after_transaction FROM stg_stock_ledger
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC NULLS FIRST, entry_id DESC) = 1) l ON o.item_code = l.item_code AND o.warehouse = l.warehouse
