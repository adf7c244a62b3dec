-- uses: market_returns
WITH months AS (
    SELECT
        market_type, date_trunc('month', trade_date)::DATE AS month_start,
        count(*) AS n, list_sort(list(change_rate::DOUBLE)) AS rates
    FROM market_returns
    GROUP BY market_type, month_start
)
SELECT
    market_type, month_start, n AS return_count,
    rates[(n + 99) // 100] AS p01,
    rates[(5 * n + 99) // 100] AS p05,
    rates[(50 * n + 99) // 100] AS p50,
    rates[(95 * n + 99) // 100] AS p95,
    rates[(99 * n + 99) // 100] AS p99
FROM months
