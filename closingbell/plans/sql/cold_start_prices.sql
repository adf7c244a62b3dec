-- uses: quote_bars
WITH bars AS (
    SELECT d.stock_code, trade_date, open, high, low, close, volume
    FROM quote_bars JOIN default_stocks AS d USING (ticker)
    QUALIFY row_number() OVER (
        PARTITION BY d.stock_code, trade_date ORDER BY ingested_at DESC, download_id DESC, row_no DESC
    ) = 1
), moves AS (
    SELECT *, lag(close::HUGEINT) OVER (PARTITION BY stock_code ORDER BY trade_date) AS base, close - base AS move
    FROM bars
)
SELECT
    * EXCLUDE (base, move),
    TRY_CAST(if(base > 0, sign(move) * ((abs(move) * 20000 + base) // (2 * base)), NULL) * 0.0001 AS DECIMAL(10, 4))
        AS change_rate
FROM moves
