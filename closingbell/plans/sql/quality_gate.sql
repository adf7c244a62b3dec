-- uses: price_suite, market_summary
WITH verdicts AS (
    SELECT
        as_of, check_name,
        if(
            check_type = 'freshness',
            coalesce((SELECT max(ingested_at) FROM raw_prices) >= as_of - INTERVAL 48 HOURS, false),
            status = 'PASS'
        ) AS passed
    FROM (SELECT *, unnest(['2025-03-23 12:00:00', '2025-03-28 18:00:00'])::TIMESTAMP AS as_of FROM price_suite)
)
SELECT
    as_of,
    count(*) AS checks_logged,
    coalesce(list(check_name ORDER BY check_name) FILTER (NOT passed), []) AS not_passed,
    NOT bool_and(passed) AS stopped,
    if(stopped, 0, (SELECT count(*) FROM market_summary)) AS summary_rows
FROM verdicts
GROUP BY as_of
