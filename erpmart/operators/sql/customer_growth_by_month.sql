-- needs: fact_sales_invoice_line
SELECT CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month, active_customers, new_customers,
       customers_to_date, 100.0::DOUBLE * new_customers / lag(customers_to_date) OVER (ORDER BY m) AS growth_pct
FROM (SELECT m, (SELECT count(DISTINCT customer_key) FROM fact_sales_invoice_line f
                 WHERE f.invoice_date_id // 10000 * 12 + f.invoice_date_id // 100 % 100 - 1 = m) AS active_customers,
             count(s.customer_key) AS new_customers, CAST(sum(count(s.customer_key)) OVER (ORDER BY m) AS BIGINT) AS customers_to_date
      FROM (SELECT unnest(range(min(invoice_date_id // 10000 * 12 + invoice_date_id // 100 % 100 - 1),
                                max(invoice_date_id // 10000 * 12 + invoice_date_id // 100 % 100))) AS m
            FROM fact_sales_invoice_line WHERE customer_key IS NOT NULL)
      LEFT JOIN (SELECT customer_key, min(invoice_date_id // 10000 * 12 + invoice_date_id // 100 % 100 - 1) AS first_month
                 FROM fact_sales_invoice_line WHERE customer_key IS NOT NULL AND invoice_date_id IS NOT NULL GROUP BY customer_key) s
        ON s.first_month = m
      GROUP BY m)
