-- needs: fact_purchase_readiness
SELECT 'PO Fulfillment Status' AS report,
       CAST(count_if(receipt_status = 'Fully Received') AS BIGINT) AS fully_received,
       CAST(count_if(receipt_status = 'Partially Received') AS BIGINT) AS partially_received,
       CAST(count_if(receipt_status = 'Not Received') AS BIGINT) AS not_received,
       CASE WHEN count_if(receipt_status = 'Fully Received') > 0
            THEN CAST(((2 * 1000 * CAST(count_if(receipt_status = 'Fully Received') AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) END AS pct_fulfilled
FROM fact_purchase_readiness WHERE fulfillment_status IN ('RECEIVED', 'PARTIALLY_RECEIVED', 'PENDING_RECEIPT')
