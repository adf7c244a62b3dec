WITH loaded (table_name, newest) AS (
    SELECT 'raw_listings', max(ingested_at) FROM raw_listings
    UNION ALL
    SELECT 'raw_prices', max(ingested_at) FROM raw_prices
    UNION ALL
    SELECT 'raw_sectors', max(ingested_at) FROM raw_sectors
), aged AS (
    SELECT table_name, TIMESTAMP '2025-03-23 12:00:00' AS clock, date_diff('microsecond', newest, clock) / 3.6e9 AS age
    FROM loaded
)
SELECT
    table_name || '_freshness' AS check_name, table_name, 'freshness' AS check_type,
    CASE WHEN age <= 48 THEN 'PASS' WHEN age > 48 THEN 'WARN' ELSE 'FAIL' END AS status,
    '<= 48h' AS expected_value, coalesce(printf('%.1fh', age), 'no data') AS actual_value,
    '' AS details, clock AS checked_at
FROM aged
