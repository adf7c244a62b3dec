-- uses: fact_daily_price
SELECT
    stock_code, trade_date, close, volume,
    lead(trade_date) OVER backward AS prev_date, lead(close) OVER backward AS prev_close, change_rate
FROM fact_daily_price
WINDOW backward AS (PARTITION BY stock_code ORDER BY trade_date DESC)
QUALIFY row_number() OVER backward = 1
