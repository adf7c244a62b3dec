-- uses: bars_with_valuation
-- Splits can't be found in plain SQL, so this reads the restated history as a table, adjusted_bars.
WITH month_ends AS (
    SELECT stock_code, trade_date, adj_close, (date_trunc('month', trade_date) + INTERVAL 1 MONTH)::DATE AS month_start
    FROM adjusted_bars
    WHERE 0 < adj_low AND adj_close BETWEEN adj_low AND adj_high
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY stock_code, month_start)
), chosen AS (
    SELECT e.month_start, market_type, later.adj_close / e.adj_close AS growth,
        (1 + 5 * (row_number() OVER (market ORDER BY pbr, e.stock_code) - 1) // count(*) OVER market)::INTEGER AS quintile
    FROM month_ends AS e
    JOIN bars_with_valuation USING (stock_code, trade_date)
    LEFT JOIN month_ends AS later ON later.stock_code = e.stock_code AND later.month_start = e.month_start + INTERVAL 1 MONTH
    WHERE market_type IS NOT NULL AND pbr > 0 AND e.month_start <= (SELECT max(trade_date) FROM raw_prices)
    WINDOW market AS (PARTITION BY e.month_start, market_type)
)
SELECT month_start, market_type, quintile, count(*) AS stocks, count(*) - count(growth) AS unpriced,
    avg(coalesce(growth, 1)) AS month_factor,
    product(month_factor) OVER (PARTITION BY market_type, quintile ORDER BY month_start) AS wealth
FROM chosen
GROUP BY month_start, market_type, quintile
