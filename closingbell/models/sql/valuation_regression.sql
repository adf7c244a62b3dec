-- uses: dim_stock
WITH valued AS (
    FROM dim_stock WHERE sector IS NOT NULL AND roe IS NOT NULL AND pbr > 0
), lines AS (
    SELECT sector, count(*) AS peers, regr_slope(ln(pbr), roe) AS slope, regr_intercept(ln(pbr), roe) AS intercept
    FROM valued
    GROUP BY sector
    HAVING count(*) >= 3 AND count(DISTINCT roe) >= 2
)
SELECT stock_code, sector, peers, slope, exp(intercept + slope * roe) AS fair_pbr, pbr / fair_pbr AS price_to_fair
FROM valued JOIN lines USING (sector)
