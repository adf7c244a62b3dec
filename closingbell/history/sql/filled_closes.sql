-- uses: trading_days, usable_closes
WITH wanted AS (
    SELECT stock_code, trade_date
    FROM (SELECT stock_code, min(trade_date) AS since, max(trade_date) AS until FROM usable_closes GROUP BY stock_code)
    JOIN trading_days ON trade_date BETWEEN since AND until
)
SELECT w.stock_code, w.trade_date, c.close, c.trade_date AS close_date, c.trade_date < w.trade_date AS filled
FROM wanted AS w ASOF JOIN usable_closes AS c ON w.stock_code = c.stock_code AND w.trade_date >= c.trade_date
