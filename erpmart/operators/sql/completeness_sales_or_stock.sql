-- needs: fact_item_master_readiness
SELECT CAST(sum(CASE WHEN readiness_status = 'COMPLETE' THEN 1 END) AS BIGINT) AS complete_count,
       CAST(sum(CASE WHEN readiness_status = 'INCOMPLETE' THEN 1 END) AS BIGINT) AS incomplete_count,
       CASE WHEN sum(CASE WHEN readiness_status = 'COMPLETE' THEN 1 END) IS NOT NULL
            THEN CAST(((2 * 1000 * CAST(sum(CASE WHEN readiness_status = 'COMPLETE' THEN 1 END) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10.0 AS DECIMAL(18, 1)) END AS pct_complete
FROM fact_item_master_readiness WHERE coalesce(is_sales, false) OR coalesce(is_stock, false)
