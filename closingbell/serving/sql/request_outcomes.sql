-- uses: served_stocks, newest_bars, market_summary
WITH limits (endpoint, usual, most) AS (
    VALUES ('stocks', 50, 500), ('prices', 30, 365), ('summary', 10, 100), ('logs', 20, 100)
), matched AS (
    SELECT
        request_id, endpoint,
        if(endpoint = 'stock', 1, coalesce(row_limit, usual)) AS allowed,
        coalesce(endpoint = 'stock' OR allowed BETWEEN 1 AND most, false)
            AND NOT (endpoint IN ('stock', 'prices') AND stock_code IS NULL) AS valid,
        CASE endpoint
            WHEN 'stock' THEN (SELECT count(*) FROM served_stocks AS t WHERE t.stock_code = r.stock_code)
            WHEN 'stocks' THEN (
                SELECT count(*) FROM served_stocks AS t WHERE coalesce(r.market_type, '') IN ('', t.market_type)
            )
            WHEN 'summary' THEN (
                SELECT count(*) FROM market_summary AS t WHERE coalesce(r.market_type, '') IN ('', t.market_type)
            )
            WHEN 'logs' THEN (SELECT count(*) FROM quality_log AS t WHERE coalesce(r.status, '') IN ('', t.status))
            WHEN 'prices' THEN (
                SELECT count(*) FROM newest_bars AS t
                WHERE t.stock_code = r.stock_code
                    AND (start_date IS NULL OR trade_date >= start_date)
                    AND (end_date IS NULL OR trade_date <= end_date)
            )
        END AS matches
    FROM read_requests AS r LEFT JOIN limits USING (endpoint)
)
SELECT
    request_id, endpoint,
    CASE WHEN NOT valid THEN 'invalid' WHEN endpoint = 'stock' AND matches = 0 THEN 'not_found' ELSE 'ok' END
        AS outcome,
    if(valid, least(matches, allowed), NULL) AS result_rows
FROM matched
