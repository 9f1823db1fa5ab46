-- needs:
SELECT posting_date,
       CAST(coalesce(sum(CASE WHEN actual_qty > 0 THEN actual_qty END), 0) AS DECIMAL(28, 6)) AS qty_in,
       CAST(coalesce(sum(CASE WHEN actual_qty < 0 THEN actual_qty END), 0) AS DECIMAL(28, 6)) AS qty_out
FROM (SELECT DISTINCT * EXCLUDE (serial_no) FROM stock_ledger_entry
      WHERE is_cancelled IS NOT NULL AND lower(trim(is_cancelled)) NOT IN ('yes', '1') AND posting_date IS NOT NULL) l
GROUP BY posting_date
