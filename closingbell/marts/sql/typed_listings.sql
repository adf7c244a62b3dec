-- Every listing with its figures as numbers, and as the cleaned text that they were read from.
WITH cleaned AS (
    SELECT
        id, stock_code, stock_name, market_type, ingested_at,
        list_transform(
            [roe, per, pbr, market_cap, current_price],
            lambda cell: trim(replace(replace(cell, ',', ''), 'N/A', ''), E' \t\n\f\r' || chr(11))
        ) AS texts
    FROM raw_listings
), numeric AS (
    SELECT
        *,
        list_transform(
            texts,
            lambda cell: if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), cell, NULL)
        ) AS numbers
    FROM cleaned
)
SELECT
    id, stock_code, stock_name, market_type, ingested_at, texts,
    TRY_CAST(numbers[1] AS DECIMAL(10, 2)) AS roe,
    TRY_CAST(numbers[2] AS DECIMAL(10, 2)) AS per,
    TRY_CAST(numbers[3] AS DECIMAL(10, 2)) AS pbr,
    TRY_CAST(TRY_CAST(numbers[4] AS DECIMAL(19, 0)) AS BIGINT) AS market_cap,
    TRY_CAST(TRY_CAST(numbers[5] AS DECIMAL(19, 0)) AS BIGINT) AS current_price
FROM numeric
