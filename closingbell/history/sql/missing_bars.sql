-- uses: trading_days
WITH held AS (
    SELECT stock_code, trade_date AS since, lead(trade_date) OVER (PARTITION BY stock_code ORDER BY trade_date) AS until
    FROM (SELECT DISTINCT stock_code, trade_date FROM raw_prices JOIN trading_days USING (trade_date))
)
SELECT stock_code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*)::INTEGER AS missing_days
FROM held JOIN trading_days ON trade_date > since AND trade_date < until
GROUP BY stock_code, since
