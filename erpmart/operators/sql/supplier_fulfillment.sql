-- needs: fact_purchase_readiness
SELECT supplier, count(*) AS po_lines,
       CAST(sum(CASE WHEN receipt_status = 'Fully Received' THEN 1 END) AS BIGINT) AS fully_received,
       CAST(sum(CASE WHEN receipt_status = 'Partially Received' THEN 1 END) AS BIGINT) AS partially_received,
       CAST(sum(CASE WHEN receipt_status = 'Not Received' THEN 1 END) AS BIGINT) AS not_received
FROM fact_purchase_readiness GROUP BY supplier
