-- uses: dim_stock
SELECT
    stock_code, sector, per,
    count(*) OVER (PARTITION BY sector) AS peers,
    rank() OVER (PARTITION BY sector ORDER BY per) AS per_rank,
    percent_rank() OVER (PARTITION BY sector ORDER BY per) AS per_percentile,
    median((per * 100)::DOUBLE) OVER (PARTITION BY sector) / 100 AS sector_median,
    per::DOUBLE / sector_median AS relative_per
FROM dim_stock
WHERE sector IS NOT NULL AND per > 0
