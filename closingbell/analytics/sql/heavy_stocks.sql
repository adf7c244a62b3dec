SELECT stock_code, count(*) AS estimated_rows, (SELECT count(*) FROM raw_prices) AS total_rows
FROM raw_prices
GROUP BY stock_code
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_prices)
