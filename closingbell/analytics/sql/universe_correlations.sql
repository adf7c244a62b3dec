-- uses: plausible_returns, dim_stock
WITH followed AS (
    FROM plausible_returns
    WHERE stock_code IN (SELECT stock_code FROM dim_stock ORDER BY market_cap DESC NULLS LAST, stock_code LIMIT 100)
)
SELECT
    a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS days,
    CASE WHEN count(DISTINCT a.change_rate) > 1 AND count(DISTINCT b.change_rate) > 1
        THEN corr(a.change_rate, b.change_rate)
    END AS correlation
FROM followed AS a JOIN followed AS b ON a.trade_date = b.trade_date AND a.stock_code < b.stock_code
GROUP BY code_a, code_b
HAVING count(*) >= 20
