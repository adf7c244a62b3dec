SELECT
    stock_code,
    max(trade_date) AS last_trade_date,
    (DATE '2025-03-23' - last_trade_date) * 24::DOUBLE AS age_hours,
    CASE WHEN age_hours <= 48 THEN 'PASS' WHEN age_hours > 48 THEN 'WARN' ELSE 'FAIL' END AS status,
    coalesce(printf('%.1fh', age_hours), 'no data') AS actual_value
FROM (SELECT DISTINCT stock_code FROM raw_listings WHERE stock_code IS NOT NULL) LEFT JOIN raw_prices USING (stock_code)
GROUP BY stock_code
