-- uses: market_summary
FROM market_summary
