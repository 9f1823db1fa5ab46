-- needs: stg_stock_ledger
SELECT l.warehouse,
       CASE WHEN r.last_receipt IS NULL THEN 'no receipt' WHEN DATE '2026-03-31' - r.last_receipt <= 30 THEN '0-30'
            WHEN DATE '2026-03-31' - r.last_receipt <= 60 THEN '31-60' WHEN DATE '2026-03-31' - r.last_receipt <= 90 THEN '61-90'
            ELSE '91+' END AS age_band,
       count(*) AS items, CAST(coalesce(sum(l.stock_value), 0) AS DECIMAL(28, 6)) AS stock_value
FROM (SELECT item_code, warehouse, stock_value, qty_after_transaction FROM stg_stock_ledger
    WHERE item_code IS NOT NULL AND warehouse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC NULLS FIRST, entry_id DESC) = 1) l
LEFT JOIN (SELECT item_code, warehouse, max(posting_date) AS last_receipt FROM stg_stock_ledger WHERE actual_qty > 0 GROUP BY ALL) r
  ON l.item_code = r.item_code AND l.warehouse = r.warehouse
GROUP BY 1, 2
