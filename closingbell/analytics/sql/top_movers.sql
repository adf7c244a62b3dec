-- uses: market_returns
SELECT
    trade_date, market_type, if(change_rate > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY trade_date, market_type, side ORDER BY abs(change_rate) DESC, stock_code))::INTEGER
        AS place,
    stock_code, stock_name, change_rate
FROM market_returns
WHERE change_rate <> 0
QUALIFY place <= 10
