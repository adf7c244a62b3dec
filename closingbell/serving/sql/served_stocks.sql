-- uses: dim_stock
SELECT * REPLACE (roe::DOUBLE AS roe, per::DOUBLE AS per, pbr::DOUBLE AS pbr)
FROM dim_stock
WHERE stock_name IS NOT NULL
