-- uses: plausible_returns, dim_stock
SELECT stock_code, stock_name, market_type, trade_date, change_rate
FROM plausible_returns JOIN dim_stock USING (stock_code)
WHERE market_type IS NOT NULL
