SELECT stock_code, trade_date, open, high, low, close, volume
FROM raw_prices
QUALIFY row_number() OVER (PARTITION BY stock_code, trade_date ORDER BY ingested_at DESC NULLS FIRST, id DESC) = 1
