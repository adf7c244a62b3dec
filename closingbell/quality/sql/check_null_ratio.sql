WITH shares AS (
    UNPIVOT (SELECT 'raw_listings' AS table_name, coalesce(avg((COLUMNS(*) IS NULL)::INTEGER), 0) FROM raw_listings)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'raw_prices' AS table_name, coalesce(avg((COLUMNS(*) IS NULL)::INTEGER), 0) FROM raw_prices)
    ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (SELECT 'raw_sectors' AS table_name, coalesce(avg((COLUMNS(*) IS NULL)::INTEGER), 0) FROM raw_sectors)
    ON COLUMNS(* EXCLUDE table_name)
)
SELECT
    table_name || '_' || name || '_null_ratio' AS check_name, table_name, 'null_ratio' AS check_type,
    if(value <= 0.1, 'PASS', 'FAIL') AS status, '<= 0.1' AS expected_value, printf('%.4f', value) AS actual_value,
    '' AS details
FROM shares
