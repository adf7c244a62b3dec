-- Every quote row, with whether it is complete, whether its values fit 64 bits, and its date.
SELECT
    *,
    len(list_filter([open, high, low, close, volume], lambda v: NOT isnan(v))) = 5 AS complete,
    len(list_filter([open, high, low, close, volume], lambda v: v >= -pow(2, 63) AND v < pow(2, 63))) = 5 AS fits,
    TRY_CAST(regexp_extract(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS trade_date
FROM quotes
