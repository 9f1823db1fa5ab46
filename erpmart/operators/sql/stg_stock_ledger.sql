-- needs: 
SELECT DISTINCT name AS entry_id, posting_date, posting_time, voucher_type, voucher_no, item_code, warehouse,
       actual_qty, qty_after_transaction, incoming_rate, outgoing_rate, valuation_rate, stock_value,
       stock_value_difference, batch_no, project, company, fiscal_year, creation, modified
FROM stock_ledger_entry
WHERE is_cancelled IS NOT NULL AND lower(trim(is_cancelled)) NOT IN ('yes', '1')
