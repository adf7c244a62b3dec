-- uses: newest_bars, timed_listings
SELECT b.stock_code, trade_date, close, ingested_at AS listed_at, market_type, roe, per, pbr, market_cap
FROM newest_bars AS b
ASOF LEFT JOIN timed_listings AS l ON b.stock_code = l.stock_code AND b.trade_date::TIMESTAMP > l.ingested_at
