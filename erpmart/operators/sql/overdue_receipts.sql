-- needs: fact_purchase_readiness
SELECT po_id, po_item_id, supplier, item_code, item_name, pending_qty, days_pending
FROM fact_purchase_readiness WHERE is_overdue AND receipt_status IN ('Not Received', 'Partially Received')
