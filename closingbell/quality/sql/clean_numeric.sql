-- uses: typed_listings
SELECT
    id, stock_code, ingested_at, roe, per, pbr, market_cap,
    list_filter(
        ['roe', 'per', 'pbr', 'market_cap'],
        lambda name, i: texts[i] <> '' AND [roe IS NULL, per IS NULL, pbr IS NULL, market_cap IS NULL][i]
    ) AS unreadable
FROM typed_listings
