-- needs: fact_sales_invoice_line, dim_date
SELECT year, month, value, prior, CAST(value - prior AS DECIMAL(29, 6)) AS change,
       CAST(value - prior AS DOUBLE) * 100 / nullif(CAST(prior AS DOUBLE), 0) AS change_pct
FROM (SELECT m.year, m.month, CAST(coalesce(r.value, 0) AS DECIMAL(28, 6)) AS value,
             lag(CAST(coalesce(r.value, 0) AS DECIMAL(28, 6))) OVER (ORDER BY m.year, m.month) AS prior
      FROM (SELECT DISTINCT year, month FROM dim_date) m
      LEFT JOIN (SELECT d.year, d.month, sum(f.signed_net_amount) AS value FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id
                 GROUP BY d.year, d.month) r ON m.year = r.year AND m.month = r.month
      WHERE m.year * 100 + m.month BETWEEN (SELECT min(d.year * 100 + d.month) FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id)
                                       AND (SELECT max(d.year * 100 + d.month) FROM fact_sales_invoice_line f JOIN dim_date d ON f.invoice_date_id = d.date_id)) t
