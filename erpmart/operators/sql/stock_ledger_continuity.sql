-- needs: stg_stock_ledger
SELECT item_code, warehouse, count(*) AS entries, count(*) FILTER (gap <> 0) AS breaks,
       arg_min(entry_id, place) FILTER (gap <> 0) AS first_break, CAST(max(abs(gap)) AS DECIMAL(28, 6)) AS largest_gap
FROM (SELECT item_code, warehouse, entry_id, row_number() OVER w AS place,
             qty_after_transaction - actual_qty - lag(qty_after_transaction) OVER w AS gap
      FROM stg_stock_ledger WHERE item_code IS NOT NULL AND warehouse IS NOT NULL AND posting_date IS NOT NULL
      WINDOW w AS (PARTITION BY item_code, warehouse ORDER BY posting_date, posting_time NULLS FIRST, creation, entry_id))
GROUP BY item_code, warehouse
