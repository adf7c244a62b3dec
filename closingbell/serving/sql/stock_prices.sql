-- uses: export_price_results
FROM export_price_results
WHERE stock_code = '004213' AND trade_date BETWEEN DATE '2024-12-02' AND DATE '2025-02-28'
ORDER BY trade_date DESC
LIMIT 30
