-- uses: fact_daily_price
SELECT stock_code, trade_date, change_rate FROM fact_daily_price WHERE change_rate BETWEEN -0.3 AND 0.3
