-- uses: check_row_count, check_null_ratio
FROM (FROM check_row_count UNION ALL FROM check_null_ratio)
WHERE check_name IN (
    'raw_listings_row_count', 'raw_listings_stock_name_null_ratio', 'raw_listings_market_type_null_ratio'
)
