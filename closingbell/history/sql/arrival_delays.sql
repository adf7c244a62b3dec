-- uses: price_versions
SELECT
    (ingested_at::DATE - trade_date)::INTEGER AS delay_days,
    count(*) FILTER (version = 1) AS arrivals,
    count(*) FILTER (revised) AS revisions,
    count(*) - arrivals - revisions AS repeats
FROM price_versions
GROUP BY delay_days
