WITH counted (table_name, minimum, actual) AS (
    SELECT 'raw_listings', 100, count(*) FROM raw_listings
    UNION ALL
    SELECT 'raw_prices', 10, count(*) FROM raw_prices
    UNION ALL
    SELECT 'raw_sectors', 1, count(*) FROM raw_sectors
)
SELECT
    table_name || '_row_count' AS check_name, table_name, 'row_count' AS check_type,
    if(actual >= minimum, 'PASS', 'FAIL') AS status, '>= ' || minimum AS expected_value,
    actual::VARCHAR AS actual_value, '' AS details
FROM counted
