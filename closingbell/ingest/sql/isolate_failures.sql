-- uses: screened_quotes
SELECT
    download_id, ticker,
    CASE
        WHEN NOT bool_or(complete) THEN 'empty'
        WHEN NOT bool_and(fits) FILTER (complete) THEN 'bad_value'
        WHEN NOT bool_and(trade_date IS NOT NULL) FILTER (complete) THEN 'bad_time'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS landed_rows,
    count(*) FILTER (NOT complete) AS incomplete_rows,
    if(outcome = 'loaded', landed_rows - incomplete_rows, 0) AS rows_inserted
FROM screened_quotes
GROUP BY download_id, ticker
