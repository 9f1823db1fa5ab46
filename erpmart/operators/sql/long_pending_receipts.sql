-- needs: fact_purchase_readiness
SELECT po_id, po_item_id, item_code, item_name, pending_qty, po_expected_delivery_date, days_pending
FROM fact_purchase_readiness WHERE pending_qty > 0 AND days_pending > 7
