-- uses: usable_closes
WITH falls AS (
    SELECT *, max(close) OVER (PARTITION BY stock_code ORDER BY trade_date) AS peak, (peak - close) / peak AS fall
    FROM usable_closes
), worst AS (
    SELECT stock_code, fall, if(fall > 0, peak, NULL) AS peak, if(fall > 0, trade_date, NULL) AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY fall DESC, trade_date) = 1
)
SELECT
    stock_code,
    (arg_max(close, trade_date) - arg_min(close, trade_date)) / arg_min(close, trade_date) AS total_return,
    fall AS max_drawdown,
    min(trade_date) FILTER (close = peak) AS peak_date,
    trough_date,
    min(trade_date) FILTER (close >= peak AND trade_date > trough_date) AS recovery_date
FROM usable_closes JOIN worst USING (stock_code)
GROUP BY stock_code, fall, trough_date
