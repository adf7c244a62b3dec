-- uses: usable_closes
SELECT
    stock_code, trade_date, close,
    if(count(*) OVER five = 5, avg(close) OVER five, NULL) AS ma_5,
    if(count(*) OVER twenty = 20, avg(close) OVER twenty, NULL) AS ma_20,
    if(count(log_return) OVER twenty = 20, stddev_samp(log_return) OVER twenty, NULL) AS volatility_20
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY stock_code ORDER BY trade_date)) AS log_return
    FROM usable_closes
)
WINDOW
    five AS (PARTITION BY stock_code ORDER BY trade_date ROWS 4 PRECEDING),
    twenty AS (PARTITION BY stock_code ORDER BY trade_date ROWS 19 PRECEDING)
