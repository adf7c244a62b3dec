SELECT
    ingested_at::DATE AS load_date,
    count(*) AS loaded_rows,
    count(*) - count(close) AS null_closes,
    min(trade_date) AS oldest_trade_date,
    max(trade_date) AS newest_trade_date,
    if(loaded_rows >= 10, 'PASS', 'FAIL') AS row_count_status,
    if(null_closes * 10 <= loaded_rows, 'PASS', 'FAIL') AS null_ratio_status
FROM raw_prices
GROUP BY load_date
