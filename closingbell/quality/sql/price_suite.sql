-- uses: check_row_count, check_null_ratio, check_freshness
SELECT * REPLACE (TIMESTAMP '2025-03-23 12:00:00' AS checked_at)
FROM (FROM check_freshness UNION ALL BY NAME FROM check_row_count UNION ALL BY NAME FROM check_null_ratio)
WHERE check_name IN ('raw_prices_row_count', 'raw_prices_close_null_ratio', 'raw_prices_freshness')
