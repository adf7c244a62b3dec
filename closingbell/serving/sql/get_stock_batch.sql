-- uses: served_stocks
SELECT request_id, s.stock_code IS NOT NULL AS found, r.stock_code, s.* EXCLUDE (stock_code)
FROM read_requests AS r LEFT JOIN served_stocks AS s ON r.stock_code = s.stock_code
WHERE endpoint = 'stock'
