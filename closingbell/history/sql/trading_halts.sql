-- uses: newest_bars
SELECT
    h.stock_code, min(h.trade_date) AS halt_start, max(h.trade_date) AS halt_end, count(*) AS halted_bars,
    t.trade_date AS resumed_on
FROM (FROM newest_bars WHERE volume = 0) AS h
ASOF LEFT JOIN (FROM newest_bars WHERE volume > 0) AS t ON h.stock_code = t.stock_code AND h.trade_date < t.trade_date
GROUP BY h.stock_code, resumed_on
