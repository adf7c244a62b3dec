-- uses: flatten_quotes
SELECT
    frame_id, ticker, row_no, split_part(ticker, '.', 1) AS stock_code,
    TRY_CAST(regexp_extract(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS trade_date,
    TRY_CAST(trunc(q.open) AS BIGINT) AS open,
    TRY_CAST(trunc(q.high) AS BIGINT) AS high,
    TRY_CAST(trunc(q.low) AS BIGINT) AS low,
    TRY_CAST(trunc(q.close) AS BIGINT) AS close,
    TRY_CAST(trunc(q.volume) AS BIGINT) AS volume,
    'quote_feed' AS source, fetched_at AS ingested_at
FROM flatten_quotes AS q JOIN quote_frames USING (frame_id)
WHERE list_count([q.open, q.high, q.low, q.close, q.volume]) = 5
QUALIFY bool_and(
    trade_date IS NOT NULL
    AND least(q.open, q.high, q.low, q.close, q.volume) >= -pow(2, 63)
    AND greatest(q.open, q.high, q.low, q.close, q.volume) < pow(2, 63)
) OVER (PARTITION BY frame_id, ticker)
