-- needs: fact_item_master_readiness
SELECT 'Item Master Completeness' AS report,
       CAST(count_if(readiness_status = 'COMPLETE') AS BIGINT) AS complete_items,
       CAST(count_if(readiness_status = 'INCOMPLETE') AS BIGINT) AS incomplete_items,
       CASE WHEN count(*) > 0 THEN CAST(((2 * 1000 * CAST(count_if(readiness_status = 'COMPLETE') AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) END AS pct_complete
FROM fact_item_master_readiness
