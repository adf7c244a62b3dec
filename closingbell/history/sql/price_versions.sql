-- Every raw price row with its place among its bar's versions, and whether it revises the one before.
SELECT
    *,
    row_number() OVER versions AS version,
    version > 1
        AND [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume]) OVER versions
        AS revised
FROM raw_prices
WINDOW versions AS (PARTITION BY stock_code, trade_date ORDER BY ingested_at NULLS LAST, id)
