-- needs: fact_sales_invoice_line
SELECT 100 * CAST(coalesce(sum(qty) FILTER (is_return), 0) AS DOUBLE) / CAST(nullif(sum(qty), 0) AS DOUBLE) AS return_rate_pct
FROM fact_sales_invoice_line
