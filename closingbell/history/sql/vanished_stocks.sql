WITH dated AS (
    FROM raw_listings WHERE stock_code IS NOT NULL AND ingested_at IS NOT NULL
), seen AS (
    SELECT stock_code, last(market_type ORDER BY ingested_at, id) FILTER (market_type IS NOT NULL) AS market_type,
        min(ingested_at)::DATE AS first_listed, max(ingested_at)::DATE AS last_listed
    FROM dated
    GROUP BY stock_code
), crawls AS (
    SELECT DISTINCT market_type AS market, ingested_at::DATE AS crawl_date FROM dated
)
SELECT stock_code, market_type, first_listed, last_listed, count(*)::INTEGER AS missed_crawls
FROM seen JOIN crawls ON market IS NOT DISTINCT FROM market_type AND crawl_date > last_listed
GROUP BY stock_code, market_type, first_listed, last_listed
HAVING count(*) >= 2
