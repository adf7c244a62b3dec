-- uses: timed_listings, newest_bars
WITH listed AS (
    SELECT stock_code, ingested_at::DATE AS trade_date, last(current_price ORDER BY ingested_at) AS listed_price
    FROM timed_listings
    GROUP BY stock_code, trade_date
)
SELECT stock_code, trade_date, listed_price, close, (listed_price::HUGEINT - close) / close AS deviation
FROM listed JOIN newest_bars USING (stock_code, trade_date)
WHERE close > 0 AND abs(listed_price::HUGEINT - close) * 100 > close
