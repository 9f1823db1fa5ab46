-- needs: stg_stock_ledger
SELECT w.name AS warehouse_id, w.warehouse_name, w.parent_warehouse, o.own_value,
       (WITH RECURSIVE below(name) AS (
            SELECT w.name UNION SELECT x.name FROM warehouse x JOIN below ON x.parent_warehouse = below.name)
        SELECT CAST(coalesce(sum(v.stock_value), 0) AS DECIMAL(28, 6))
        FROM below LEFT JOIN (SELECT item_code, warehouse, stock_value, qty_after_transaction FROM stg_stock_ledger
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC NULLS FIRST, entry_id DESC) = 1) v ON v.warehouse = below.name) AS total_value
FROM warehouse w
JOIN (SELECT x.name, CAST(coalesce(sum(v.stock_value), 0) AS DECIMAL(28, 6)) AS own_value
      FROM warehouse x LEFT JOIN (SELECT item_code, warehouse, stock_value, qty_after_transaction FROM stg_stock_ledger
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC NULLS FIRST, entry_id DESC) = 1) v ON v.warehouse = x.name GROUP BY x.name) o ON o.name = w.name
