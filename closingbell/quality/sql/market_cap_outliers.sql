-- uses: typed_listings
WITH caps AS (
    SELECT id, stock_code, ingested_at, market_cap FROM typed_listings WHERE market_cap > 0
), daily AS (
    FROM caps QUALIFY row_number() OVER (PARTITION BY stock_code, ingested_at::DATE ORDER BY ingested_at DESC, id DESC) = 1
)
SELECT caps.*, usual_market_cap
FROM caps JOIN (SELECT stock_code, median(market_cap) AS usual_market_cap FROM daily GROUP BY stock_code) USING (stock_code)
WHERE market_cap NOT BETWEEN usual_market_cap / 100 AND usual_market_cap * 100
