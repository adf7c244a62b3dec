-- uses: timed_listings
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stock_code ORDER BY ingested_at)
        - row_number() OVER (PARTITION BY stock_code, stock_name, market_type ORDER BY ingested_at) AS island
    FROM timed_listings
)
SELECT
    stock_code,
    min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY stock_code ORDER BY min(ingested_at)) AS valid_to,
    stock_name, market_type, count(*) AS listings
FROM islands
GROUP BY stock_code, stock_name, market_type, island
