WITH ids AS (
    SELECT 'raw_listings' AS table_name, count(*) - len(list(DISTINCT id)) AS surplus, count(*) - count(id) AS missing
    FROM raw_listings
    UNION ALL
    SELECT 'raw_prices', count(*) - len(list(DISTINCT id)), count(*) - count(id) FROM raw_prices
    UNION ALL
    SELECT 'raw_sectors', count(*) - len(list(DISTINCT id)), count(*) - count(id) FROM raw_sectors
), broken (table_name, subject, check_type, found) AS (
    SELECT table_name, NULL, 'unique_key', coalesce(surplus, 0) FROM ids
    UNION ALL
    SELECT table_name, 'id', 'not_null', missing FROM ids
    UNION ALL
    SELECT 'raw_prices', 'stock_code', 'not_null', count(*) - count(stock_code) FROM raw_prices
    UNION ALL
    SELECT 'raw_prices', 'trade_date', 'not_null', count(*) - count(trade_date) FROM raw_prices
)
SELECT
    concat_ws('_', table_name, subject, check_type) AS check_name, table_name, check_type,
    if(found = 0, 'PASS', 'FAIL') AS status, '0' AS expected_value, found::VARCHAR AS actual_value, '' AS details
FROM broken
