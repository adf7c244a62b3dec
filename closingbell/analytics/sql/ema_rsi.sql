-- uses: usable_closes
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY trade_date) AS n FROM usable_closes
), smoothed AS (
    SELECT *, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT
        b.*,
        ema_12 + (b.close - ema_12) * 2 / 13,
        ema_26 + (b.close - ema_26) * 2 / 27,
        gain + (greatest(b.close - s.close, 0) - gain) / if(b.n = 2, 1, 14),
        loss + (greatest(s.close - b.close, 0) - loss) / if(b.n = 2, 1, 14)
    FROM smoothed AS s JOIN numbered AS b ON b.stock_code = s.stock_code AND b.n = s.n + 1
)
SELECT stock_code, trade_date, close, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM smoothed
