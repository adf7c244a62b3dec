-- uses: dim_stock
WITH mentions AS (
    SELECT stock_code, id AS listing FROM raw_listings
    UNION ALL BY NAME
    SELECT stock_code, sector_name FROM raw_sectors
    UNION ALL BY NAME
    SELECT stock_code, trade_date FROM raw_prices
)
SELECT
    stock_code,
    count(listing) AS listing_rows,
    count(DISTINCT sector_name) AS sectors,
    count(DISTINCT trade_date) AS bars,
    min(trade_date) AS first_trade_date,
    max(trade_date) AS last_trade_date,
    CASE
        WHEN listing_rows = 0 THEN 'no_listing'
        WHEN market_type IS NULL THEN 'no_market'
        WHEN bars = 0 THEN 'no_bars'
        ELSE 'counted'
    END AS coverage
FROM mentions LEFT JOIN dim_stock USING (stock_code)
WHERE stock_code IS NOT NULL
GROUP BY stock_code, market_type
