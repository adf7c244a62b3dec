-- uses: typed_listings
-- One listing per stock and known time.
FROM typed_listings
WHERE stock_code IS NOT NULL AND ingested_at IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY stock_code, ingested_at)
