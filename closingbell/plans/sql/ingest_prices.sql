-- uses: quote_bars
SELECT * EXCLUDE (ticker) FROM quote_bars
