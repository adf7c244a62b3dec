-- uses: newest_bars
SELECT stock_code, trade_date, close FROM newest_bars WHERE close > 0
