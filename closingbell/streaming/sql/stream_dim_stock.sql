-- uses: dim_stock
FROM dim_stock
