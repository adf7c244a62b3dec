-- uses: screened_quotes
SELECT
    download_id, ticker, row_no, split_part(ticker, '.', 1) AS stock_code, trade_date,
    TRY_CAST(trunc(open) AS BIGINT) AS open,
    TRY_CAST(trunc(high) AS BIGINT) AS high,
    TRY_CAST(trunc(low) AS BIGINT) AS low,
    TRY_CAST(trunc(close) AS BIGINT) AS close,
    TRY_CAST(trunc(volume) AS BIGINT) AS volume,
    'quote_feed' AS source, fetched_at AS ingested_at
FROM screened_quotes
WHERE complete
QUALIFY bool_and(fits AND trade_date IS NOT NULL) OVER (PARTITION BY download_id, ticker)
