-- uses: plausible_returns, bars_with_valuation
WITH days AS (
    SELECT trade_date, market_type, count(*) AS stocks, 1 + weighted_avg(change_rate::DOUBLE, market_cap) AS day_factor
    FROM plausible_returns JOIN bars_with_valuation USING (stock_code, trade_date)
    WHERE market_type IS NOT NULL AND market_cap > 0
    GROUP BY trade_date, market_type
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY market_type ORDER BY trade_date) AS index_level FROM days
