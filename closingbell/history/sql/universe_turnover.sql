-- uses: timed_listings
WITH standings AS (
    SELECT crawl_date, stock_code, last(market_cap ORDER BY ingested_at) AS market_cap
    FROM (SELECT DISTINCT ingested_at::DATE AS crawl_date FROM timed_listings)
    JOIN timed_listings ON ingested_at::DATE <= crawl_date
    GROUP BY crawl_date, stock_code
), chosen AS (
    SELECT
        *, row_number() OVER (PARTITION BY crawl_date ORDER BY market_cap DESC NULLS LAST, stock_code) <= 100 AS member
    FROM standings
)
SELECT crawl_date, stock_code, if(member, 'entered', 'left') AS move, market_cap
FROM chosen
QUALIFY member <> lag(member, 1, false) OVER (PARTITION BY stock_code ORDER BY crawl_date)
