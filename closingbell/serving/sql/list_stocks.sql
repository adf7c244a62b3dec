-- uses: served_stocks
FROM served_stocks WHERE market_type = 'KOSPI' ORDER BY market_cap DESC NULLS LAST, stock_code LIMIT 50
