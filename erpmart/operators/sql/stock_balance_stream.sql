-- needs:
SELECT item_code, warehouse, qty_after_transaction AS current_qty, posting_date AS last_posting_date, name AS last_entry_id
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_code, warehouse
                                   ORDER BY posting_date DESC NULLS FIRST, name DESC) AS rn
      FROM stock_ledger_entry
      WHERE is_cancelled IS NOT NULL AND lower(trim(is_cancelled)) NOT IN ('yes', '1')
        AND item_code IS NOT NULL AND warehouse IS NOT NULL) l
WHERE rn = 1
