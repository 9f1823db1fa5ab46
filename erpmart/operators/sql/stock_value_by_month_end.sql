-- needs: stg_stock_ledger
SELECT warehouse, month_end, count(*) AS items, CAST(coalesce(sum(stock_value), 0) AS DECIMAL(28, 6)) AS stock_value
FROM (
    SELECT m.month_end, l.warehouse, l.item_code, arg_max(struct_pack(v := l.stock_value), (l.posting_date, l.entry_id)).v AS stock_value
    FROM (SELECT DISTINCT last_day(CAST(d AS DATE)) AS month_end
          FROM (SELECT min(posting_date) AS first, max(posting_date) AS newest FROM stg_stock_ledger WHERE item_code IS NOT NULL AND warehouse IS NOT NULL),
               unnest(generate_series(CAST(date_trunc('month', first) AS TIMESTAMP), CAST(newest AS TIMESTAMP), INTERVAL 1 MONTH)) AS t(d)) m
    JOIN stg_stock_ledger l ON l.posting_date <= m.month_end
    WHERE l.item_code IS NOT NULL AND l.warehouse IS NOT NULL
    GROUP BY ALL
) GROUP BY warehouse, month_end
