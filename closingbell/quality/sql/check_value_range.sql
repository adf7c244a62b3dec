WITH bounds (name, lowest, highest) AS (
    SELECT unnest(['open', 'high', 'low', 'close']), 1, 10000000
    UNION ALL
    SELECT 'volume', 0, 100000000000
)
SELECT
    'raw_prices_' || name || '_value_range' AS check_name, 'raw_prices' AS table_name, 'value_range' AS check_type,
    if(count(*) FILTER (value NOT BETWEEN lowest AND highest) = 0, 'PASS', 'FAIL') AS status,
    count(*) FILTER (value < lowest) AS too_low,
    count(*) FILTER (value > highest) AS too_high,
    min(value) AS min_value,
    max(value) AS max_value
FROM bounds LEFT JOIN (UNPIVOT raw_prices ON open, high, low, close, volume) USING (name)
GROUP BY name
