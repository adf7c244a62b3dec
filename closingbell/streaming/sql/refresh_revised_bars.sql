-- uses: fact_daily_price
FROM fact_daily_price
