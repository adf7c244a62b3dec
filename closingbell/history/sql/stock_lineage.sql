WITH RECURSIVE names AS (
    SELECT DISTINCT
        stock_code,
        nullif(regexp_replace(nfc_normalize(stock_name), '^[\s\v\pZ\x{85}]+|[\s\v\pZ\x{85}]+$', '', 'g'), '') AS name
    FROM raw_listings
    WHERE stock_code IS NOT NULL
), links AS (
    SELECT stock_code AS a, min(stock_code) OVER (PARTITION BY name) AS b FROM names WHERE name IS NOT NULL
), reachable AS (
    SELECT stock_code, stock_code AS other FROM names
    UNION
    SELECT stock_code, b FROM reachable JOIN (FROM links UNION SELECT b, a FROM links) ON other = a
)
SELECT stock_code, min(other) AS lineage_code, count(DISTINCT other) AS lineage_size FROM reachable GROUP BY stock_code
