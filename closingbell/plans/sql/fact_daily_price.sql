-- uses: newest_bars
-- Rounding is done in integers, because DuckDB divides decimals as doubles.
WITH moves AS (
    SELECT *, lag(close::HUGEINT) OVER (PARTITION BY stock_code ORDER BY trade_date) AS base, close - base AS move
    FROM newest_bars
)
SELECT
    * EXCLUDE (base, move),
    TRY_CAST(if(base > 0, sign(move) * ((abs(move) * 20000 + base) // (2 * base)), NULL) * 0.0001 AS DECIMAL(10, 4))
        AS change_rate
FROM moves
