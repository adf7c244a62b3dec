-- uses: typed_listings
SELECT
    stock_code, stock_name, market_type,
    (SELECT min(sector_name) FROM raw_sectors AS s WHERE s.stock_code = l.stock_code) AS sector,
    roe, per, pbr, market_cap
FROM typed_listings AS l
WHERE stock_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY ingested_at DESC NULLS FIRST, id DESC) = 1
