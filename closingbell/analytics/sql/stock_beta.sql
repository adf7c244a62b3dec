-- uses: market_returns
WITH paired AS (
    SELECT *, (change_rate * 10000)::BIGINT AS own, sum(own) OVER same_day / count(*) OVER same_day AS market
    FROM market_returns
    WINDOW same_day AS (PARTITION BY trade_date, market_type)
)
SELECT
    stock_code, market_type, count(*) AS days,
    if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
    if(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market), NULL) AS correlation
FROM paired
GROUP BY stock_code, market_type
HAVING count(*) >= 20
