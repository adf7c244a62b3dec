-- uses: newest_bars, dim_stock
WITH totals AS (
    SELECT
        trade_date,
        ['sector', 'market', NULL, 'all'][grouping(market_type, sector) + 1] AS level,
        market_type, sector,
        count(DISTINCT stock_code)::INTEGER AS total_stocks,
        list_transform(
            [(sum(per), count(per)), (sum(pbr), count(pbr)), (sum(roe), count(roe))],
            lambda t: (sign(t[1]) * (((abs(t[1]) * 200)::HUGEINT + t[2]) // nullif(2 * t[2], 0)) * 0.01)::DECIMAL(10, 2)
        ) AS means,
        TRY_CAST(sum(volume) AS BIGINT) AS total_volume,
        TRY_CAST(sum(market_cap) AS BIGINT) AS total_market_cap
    FROM newest_bars JOIN dim_stock USING (stock_code)
    WHERE market_type IS NOT NULL
    GROUP BY trade_date, ROLLUP (market_type, sector)
)
SELECT
    trade_date, level, market_type, sector, total_stocks,
    means[1] AS avg_per, means[2] AS avg_pbr, means[3] AS avg_roe,
    total_volume, total_market_cap
FROM totals
