-- uses: fact_daily_price, dim_stock
WITH remaining AS (
    SELECT stock_code, trade_date, open, high, low, close, volume
    FROM raw_prices
    WHERE ingested_at IS NULL OR ingested_at::DATE NOT IN (DATE '2025-01-15', DATE '2025-03-21')
    QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC NULLS FIRST, id DESC) = 1
), moves AS (
    SELECT *, lag(close::HUGEINT) OVER (PARTITION BY stock_code ORDER BY trade_date) AS base, close - base AS move
    FROM remaining
), rebuilt AS (
    SELECT
        *,
        TRY_CAST(if(base > 0, sign(move) * ((abs(move) * 20000 + base) // (2 * base)), NULL) * 0.0001 AS DECIMAL(10, 4))
            AS change_rate
    FROM moves
), days AS (
    SELECT trade_date, count(market_type) AS day_stocks FROM remaining JOIN dim_stock USING (stock_code) GROUP BY ALL
)
SELECT
    stock_code, trade_date,
    if(n.stock_code IS NULL, 'removed', 'restated') AS action,
    o.close AS old_close, n.close AS new_close,
    o.volume AS old_volume, n.volume AS new_volume,
    o.change_rate AS old_change_rate, n.change_rate AS new_change_rate,
    coalesce(day_stocks, 0) AS day_stocks
FROM fact_daily_price AS o
LEFT JOIN rebuilt AS n USING (stock_code, trade_date)
LEFT JOIN days USING (trade_date)
WHERE n.stock_code IS NULL
    OR (o.open, o.high, o.low, o.close, o.volume, o.change_rate)
        IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume, n.change_rate)
