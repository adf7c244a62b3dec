-- uses: target_universe, isolate_failures
SELECT
    stock_code, ticker,
    count(download_id) AS downloads,
    count(*) FILTER (outcome = 'loaded') AS loaded_downloads,
    coalesce(sum(rows_inserted), 0)::BIGINT AS bars,
    CASE
        WHEN downloads = 0 THEN 'not_landed'
        WHEN loaded_downloads = 0 THEN 'failed'
        WHEN loaded_downloads < downloads THEN 'partial'
        ELSE 'complete'
    END AS status
FROM target_universe LEFT JOIN isolate_failures USING (ticker)
GROUP BY stock_code, ticker
