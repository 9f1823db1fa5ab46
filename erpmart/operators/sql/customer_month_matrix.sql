-- needs: fact_sales_invoice_line, dim_customer, dim_date
SELECT t.customer_key, t.customer_name,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 4 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_04,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 5 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_05,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 6 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_06,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 7 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_07,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 8 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_08,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 9 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_09,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 10 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_10,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 11 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_11,
       CAST(sum(CASE WHEN d.year = 2025 AND d.month = 12 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2025_12,
       CAST(sum(CASE WHEN d.year = 2026 AND d.month = 1 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2026_01,
       CAST(sum(CASE WHEN d.year = 2026 AND d.month = 2 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2026_02,
       CAST(sum(CASE WHEN d.year = 2026 AND d.month = 3 THEN f.signed_net_amount END) AS DECIMAL(28, 6)) AS m_2026_03
FROM (SELECT f.customer_key, c.customer_name, sum(f.signed_net_amount) AS revenue
      FROM fact_sales_invoice_line f JOIN dim_customer c ON f.customer_key = c.customer_key
      WHERE NOT f.is_return GROUP BY f.customer_key, c.customer_name
      ORDER BY revenue DESC NULLS LAST, c.customer_name ASC NULLS LAST, f.customer_key LIMIT 10) t
LEFT JOIN fact_sales_invoice_line f ON f.customer_key = t.customer_key AND NOT f.is_return
LEFT JOIN dim_date d ON f.invoice_date_id = d.date_id
GROUP BY t.customer_key, t.customer_name
