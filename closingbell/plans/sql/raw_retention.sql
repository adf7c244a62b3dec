FROM raw_listings WHERE ingested_at >= TIMESTAMP '2025-01-01' OR ingested_at IS NULL
