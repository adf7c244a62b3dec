SELECT DISTINCT trade_date FROM raw_prices WHERE isodow(trade_date) <= 5
