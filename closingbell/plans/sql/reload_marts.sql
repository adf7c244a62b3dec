-- uses: newest_bars
WITH accepted AS (
    SELECT stock_code, market_type, market_cap, TRY_CAST(COLUMNS(['per', 'pbr', 'roe'])::VARCHAR AS DECIMAL(10, 2))
    FROM (SELECT DISTINCT * FROM supplied_stocks WHERE stock_code IS NOT NULL AND stock_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY stock_code) = 1
), totals AS (
    SELECT
        trade_date, market_type,
        count(DISTINCT stock_code)::INTEGER AS total_stocks,
        list_transform(
            [(sum(per), count(per)), (sum(pbr), count(pbr)), (sum(roe), count(roe))],
            lambda t: (sign(t[1]) * (((abs(t[1]) * 200)::HUGEINT + t[2]) // nullif(2 * t[2], 0)) * 0.01)::DECIMAL(10, 2)
        ) AS means,
        TRY_CAST(sum(volume) AS BIGINT) AS total_volume,
        TRY_CAST(sum(market_cap) AS BIGINT) AS total_market_cap
    FROM newest_bars JOIN accepted USING (stock_code)
    WHERE market_type IS NOT NULL
    GROUP BY trade_date, market_type
)
SELECT
    trade_date, market_type, total_stocks,
    means[1] AS avg_per, means[2] AS avg_pbr, means[3] AS avg_roe,
    total_volume, total_market_cap
FROM totals
