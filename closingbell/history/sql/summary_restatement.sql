-- uses: market_summary, timed_listings
WITH old_bars AS (
    FROM raw_prices
    WHERE ingested_at < TIMESTAMP '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC, id DESC) = 1
), old_stocks AS (
    FROM timed_listings
    WHERE ingested_at < TIMESTAMP '2025-02-01'
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY stock_code)
), old_summary AS (
    SELECT
        trade_date, market_type,
        count(*)::INTEGER AS total_stocks,
        (sign(sum(per)) * (((abs(sum(per)) * 200)::HUGEINT + count(per)) // nullif(2 * count(per), 0)) * 0.01)
            ::DECIMAL(10, 2) AS avg_per,
        TRY_CAST(sum(volume) AS BIGINT) AS total_volume,
        TRY_CAST(sum(market_cap) AS BIGINT) AS total_market_cap
    FROM old_bars JOIN old_stocks USING (stock_code)
    WHERE market_type IS NOT NULL
    GROUP BY trade_date, market_type
)
SELECT
    trade_date, market_type,
    CASE WHEN o.total_stocks IS NULL THEN 'added' WHEN n.total_stocks IS NULL THEN 'removed' ELSE 'restated' END
        AS status,
    o.total_stocks AS old_total_stocks, n.total_stocks AS new_total_stocks,
    o.avg_per AS old_avg_per, n.avg_per AS new_avg_per,
    o.total_volume AS old_total_volume, n.total_volume AS new_total_volume,
    o.total_market_cap AS old_total_market_cap, n.total_market_cap AS new_total_market_cap
FROM old_summary AS o FULL JOIN market_summary AS n USING (trade_date, market_type)
WHERE trade_date < DATE '2025-02-01' AND (
    o.total_stocks IS DISTINCT FROM n.total_stocks
    OR o.avg_per IS DISTINCT FROM n.avg_per
    OR o.total_volume IS DISTINCT FROM n.total_volume
    OR o.total_market_cap IS DISTINCT FROM n.total_market_cap
)
