-- uses: fact_daily_price
SELECT * REPLACE (change_rate::DOUBLE AS change_rate) FROM fact_daily_price
