-- uses: export_price_results
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY trade_date DESC))::INTEGER AS place, p.*
FROM read_requests AS r JOIN export_price_results AS p ON r.stock_code = p.stock_code
WHERE endpoint = 'prices'
    AND coalesce(row_limit, 30) BETWEEN 1 AND 365
    AND (start_date IS NULL OR trade_date >= start_date)
    AND (end_date IS NULL OR trade_date <= end_date)
QUALIFY place <= coalesce(row_limit, 30)
