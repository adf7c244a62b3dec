-- uses: dim_stock
-- Capping any number of the largest stocks and scaling up the rest gives a factor; the largest of these is right.
WITH ranked AS (
    SELECT
        stock_code, market_type, market_cap,
        5 / count(*) OVER (PARTITION BY market_type) AS ceiling,
        market_cap / sum(market_cap) OVER (PARTITION BY market_type) AS raw_weight,
        (1 - ceiling * (rank() OVER (PARTITION BY market_type ORDER BY market_cap DESC) - 1))
            / sum(market_cap) OVER (PARTITION BY market_type ORDER BY market_cap) AS factor
    FROM dim_stock
    WHERE market_type IS NOT NULL AND market_cap > 0
)
SELECT
    stock_code, market_type, market_cap, raw_weight,
    least(ceiling, market_cap * max(factor) OVER (PARTITION BY market_type)) AS weight
FROM ranked
