-- uses: market_summary
SELECT
    'agg_market_summary_row_count' AS check_name, 'agg_market_summary' AS table_name, 'row_count' AS check_type,
    if(count(*) >= 1, 'PASS', 'FAIL') AS status, '>= 1' AS expected_value, count(*)::VARCHAR AS actual_value,
    '' AS details
FROM market_summary
