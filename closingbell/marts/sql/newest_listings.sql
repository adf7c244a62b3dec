FROM raw_listings
WHERE stock_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY ingested_at DESC NULLS FIRST, id DESC) = 1
