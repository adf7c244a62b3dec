-- uses: price_versions
SELECT
    stock_code, trade_date,
    count(*) AS versions,
    count(*) FILTER (revised) AS revisions,
    first(close ORDER BY version) AS first_close,
    last(close ORDER BY version) AS last_close,
    first(volume ORDER BY version) AS first_volume,
    last(volume ORDER BY version) AS last_volume,
    last(ingested_at ORDER BY version) FILTER (revised) AS last_revised_at
FROM price_versions
GROUP BY stock_code, trade_date
HAVING revisions > 0
