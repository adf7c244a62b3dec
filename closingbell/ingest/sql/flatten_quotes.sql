WITH tickers AS (
    SELECT *, unnest(list_distinct(list_transform(series, lambda s: s.ticker))) AS symbol FROM quote_frames
), bars AS (
    SELECT
        frame_id, symbol, generate_subscripts(bar_times, 1) AS row_no, unnest(bar_times) AS ts,
        list_transform(
            ['Open', 'High', 'Low', 'Close', 'Volume'],
            lambda name: list_filter(series, lambda s: s.ticker = symbol AND s.field = name)[1].vals
        ) AS fields
    FROM tickers
), picked AS (
    SELECT *, list_transform(fields, lambda vals: nullif(vals[row_no], 'NaN'::DOUBLE)) AS v FROM bars
)
SELECT
    frame_id, symbol AS ticker, row_no::INTEGER AS row_no, ts,
    v[1] AS open, v[2] AS high, v[3] AS low, v[4] AS close, v[5] AS volume
FROM picked
