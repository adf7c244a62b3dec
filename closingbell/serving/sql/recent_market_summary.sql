-- uses: market_summary
SELECT * REPLACE (avg_per::DOUBLE AS avg_per, avg_pbr::DOUBLE AS avg_pbr, avg_roe::DOUBLE AS avg_roe)
FROM market_summary
ORDER BY trade_date DESC, market_type
LIMIT 10
