-- uses: market_returns
WITH days AS (
    SELECT
        trade_date, market_type,
        count(*) FILTER (change_rate > 0) AS advancers,
        count(*) FILTER (change_rate < 0) AS decliners,
        count(*) FILTER (change_rate = 0) AS unchanged,
        median((change_rate * 10000)::DOUBLE) / 10000 AS median_return
    FROM market_returns
    GROUP BY trade_date, market_type
)
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market_type ORDER BY trade_date))::BIGINT AS ad_line FROM days
